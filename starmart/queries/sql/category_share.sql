SELECT category, part AS total_sales, whole::BIGINT AS overall_sales,
    if(whole = 0, NULL, concat(rtrim(rtrim((hundredths * 0.01)::VARCHAR, '0'), '.'), '%'))
        AS percentage_total
FROM (
    SELECT *,
        (sign(part) * sign(whole) * (
            (abs(part)::HUGEINT * 20000 + abs(whole)) // nullif(2 * abs(whole), 0)
        ))::BIGINT AS hundredths
    FROM (
        SELECT category, total_revenue AS part, sum(total_revenue) OVER () AS whole
        FROM revenue_by_category
    )
)
ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST
