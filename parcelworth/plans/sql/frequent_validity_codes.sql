SELECT *
FROM (
    SELECT saleval_desc, count(*) AS sale_count
    FROM fairfax_sales
    GROUP BY saleval_desc
    ORDER BY sale_count DESC, saleval_desc NULLS FIRST
    LIMIT 10
)
ORDER BY sale_count
