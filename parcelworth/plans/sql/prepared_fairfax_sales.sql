SELECT s.objectid AS sale_id, p.objectid AS point_id, w.objectid AS dwelling_id, s.parid,
       s.day AS saledt, price, x, y, yrblt, effyr, yrremod, rmbed, fixbath, fixhalf, recromarea,
       wbfp_pf, bsmtcar, sfla, grade_desc, bsmt_desc, cdu_desc, extwall_desc, heat_desc,
       user13_desc AS roof
FROM {{verified_fairfax_sales}} s
JOIN fairfax_address_points p ON p.parcel_identification_number = s.parid
JOIN fairfax_dwellings w ON w.parid = s.parid
WHERE price > 100000 AND price < 2000000 AND (s.saledt IS NULL OR s.day IS NOT NULL)
