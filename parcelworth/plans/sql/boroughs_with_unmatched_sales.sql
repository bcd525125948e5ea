SELECT borough, sale_count, unmatched_count
FROM (SELECT borough, count(*) AS sale_count FROM {{residential_city_sales}} GROUP BY borough)
JOIN (SELECT borough, count(*) AS unmatched_count FROM {{sales_without_a_lot}} GROUP BY borough)
USING (borough)
ORDER BY borough
