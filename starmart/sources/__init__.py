"""Definitions of the six feeds, and readers for CSV files, line archives and Parquet extracts."""
