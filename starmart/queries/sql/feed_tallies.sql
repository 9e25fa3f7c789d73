-- Each feed's accepted and rejected lines, and the most rejected lines in one of its files.
SELECT step, feed AS table_name,
    coalesce(sum(accepted), 0)::BIGINT AS accepted,
    coalesce(sum(rejected), 0)::BIGINT AS rejected,
    coalesce(max(rejected), 0) AS worst_file
FROM feed_layouts
LEFT JOIN (
    SELECT feed, count(*) - count(reason) AS accepted, count(reason) AS rejected
    FROM judged_lines
    GROUP BY feed, file_name
) USING (feed)
GROUP BY step, feed
