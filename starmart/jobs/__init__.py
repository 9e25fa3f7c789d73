"""Jobs that write to the warehouse: loads, merges and suites that persist their results."""
