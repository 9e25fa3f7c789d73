"""Storage layer: the warehouse's Parquet tables, catalog registration and scratch space."""
