"""Column expressions shared across jobs. All are native Spark expressions."""
