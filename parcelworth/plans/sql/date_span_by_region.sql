SELECT region, min(sale_date) AS first_date, max(sale_date) AS last_date,
       count(sale_date) AS dated_rows, count(*) - count(sale_date) AS undated_rows
FROM {{sales_of_all_regions}}
GROUP BY region
