SELECT parid, objectid AS sale_id, sale_date, price,
       count(*) OVER (PARTITION BY parid) AS sale_count
FROM {{dated_parcel_sales}}
QUALIFY row_number() OVER (PARTITION BY parid ORDER BY sale_date DESC, objectid DESC) = 1
