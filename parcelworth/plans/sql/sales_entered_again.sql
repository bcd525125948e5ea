SELECT parid, sale_date, price, count(*) AS record_count, min(objectid) AS first_id,
       min(recorded_at) AS first_recorded, max(recorded_at) AS last_recorded
FROM {{dated_parcel_sales}}
GROUP BY parid, sale_date, price
HAVING record_count > 1
