SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, count(*) AS sale_count,
       avg(price) AS mean_price, max(sale_date) AS last_date
FROM (SELECT DISTINCT parid, sale_date, price FROM {{dated_parcel_sales}})
GROUP BY sale_month
