"""Source-agnostic DataFrame operators that take column names and constants as arguments."""
