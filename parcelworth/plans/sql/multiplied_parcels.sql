SELECT s.parid, count(DISTINCT s.objectid) AS sale_count, count(DISTINCT p.objectid) AS point_count,
       count(DISTINCT w.objectid) AS dwelling_count, count(*) AS joined_rows,
       joined_rows - sale_count AS extra_rows
FROM {{verified_fairfax_sales}} s
JOIN fairfax_address_points p ON p.parcel_identification_number = s.parid
JOIN fairfax_dwellings w ON w.parid = s.parid
WHERE price > 100000 AND price < 2000000
GROUP BY s.parid
HAVING extra_rows > 0
