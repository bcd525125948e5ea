SELECT *
FROM (
    SELECT * REPLACE (try_cast(sale_date AS DATE) AS sale_date,
                      try_cast(sale_price AS DOUBLE) AS sale_price)
    FROM {{geocoded_state_sales}}
    WHERE regexp_full_match(sale_date, '\d{4}-\d{2}-\d{2}')
      AND regexp_full_match(sale_price, '-?\d+(\.\d+)?')
)
WHERE sale_date IS NOT NULL AND sale_price > 100000 AND sale_price < 2000000
