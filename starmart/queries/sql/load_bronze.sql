SELECT * EXCLUDE (max_errors) FROM bronze_outcomes WHERE max_errors = 10
