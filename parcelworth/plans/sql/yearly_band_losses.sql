SELECT CAST(year(day) AS INTEGER) AS sale_year, count(*) AS sale_count,
       count(*) FILTER (price IS NULL OR isnan(price)) AS no_price,
       count(*) FILTER (price <= 100000) AS too_low,
       count(*) FILTER (price >= 2000000 AND NOT isnan(price)) AS too_high,
       sale_count - no_price - too_low - too_high AS in_band,
       in_band / sale_count AS kept_share
FROM {{verified_fairfax_sales}}
GROUP BY sale_year
