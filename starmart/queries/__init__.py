"""Predefined queries over an extract. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write data use a scratch warehouse that lasts for the lifetime of the application.
For a persistent warehouse, use ``starmart.jobs`` or the CLI.
"""
