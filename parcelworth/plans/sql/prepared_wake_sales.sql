SELECT w.objectid AS parcel_id, p.objectid AS point_id, w.pin_num, d.day AS sale_date, totsalprice,
       latitude, longitude, bldg_val, land_val, total_value, year_built, deisgn_styl
FROM wake_parcels w
JOIN wake_address_points p ON p.pin_num = w.pin_num
LEFT JOIN {{slash_dates}} d ON d.text = w.sale_date
WHERE totsalprice > 100000 AND totsalprice < 2000000
  AND (w.sale_date IS NULL OR d.day IS NOT NULL)
