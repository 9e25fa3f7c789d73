-- How a bronze load ends under an error limit of 5 and of 10.
SELECT max_errors, step, table_name,
    CASE WHEN step > failing THEN 'skipped' WHEN step = failing THEN 'failed' ELSE 'loaded' END
        AS status,
    CASE WHEN status = 'loaded' THEN accepted END AS rows_loaded,
    CASE WHEN status <> 'skipped' THEN rejected END AS rows_rejected
FROM (
    SELECT *, min(step) FILTER (worst_file > max_errors) OVER (PARTITION BY max_errors) AS failing
    FROM (SELECT *, unnest([5, 10]) AS max_errors FROM feed_tallies)
)
