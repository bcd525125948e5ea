WITH months AS (
    SELECT region, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
           count(*) AS row_count, min(sale_date) AS first_date, max(sale_date) AS last_date,
           median(price) AS median_price
    FROM {{sales_of_all_regions}}
    WHERE sale_date IS NOT NULL
    GROUP BY region, sale_month
)
SELECT m.*, m.median_price / earlier.median_price - 1 AS yearly_change
FROM months m
LEFT JOIN months earlier
  ON earlier.region = m.region AND earlier.sale_month = m.sale_month - INTERVAL 12 MONTH
