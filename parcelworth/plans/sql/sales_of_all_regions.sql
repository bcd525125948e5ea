SELECT 'dc' AS region, ssl AS parcel, saledate AS sale_date, price, ayb AS year_built,
       gba AS living_area
FROM {{prepared_dc_sales}}
UNION ALL SELECT 'fairfax', parid, saledt, price, yrblt, sfla FROM {{prepared_fairfax_sales}}
UNION ALL SELECT 'nyc', CAST(bbl AS VARCHAR), sale_date, sale_price, yearbuilt, NULL
FROM {{prepared_city_sales}}
UNION ALL SELECT 'wake', pin_num, sale_date, totsalprice, year_built, NULL
FROM {{prepared_wake_sales}}
