WITH verified AS {{verified_fairfax_sales}}, with_point AS (
    SELECT s.* FROM verified s JOIN fairfax_address_points ON parcel_identification_number = parid
), with_dwelling AS (
    SELECT s.* FROM with_point s JOIN fairfax_dwellings USING (parid)
), in_band AS (
    SELECT * FROM with_dwelling WHERE price > 100000 AND price < 2000000
), date_checked AS (
    SELECT * FROM in_band WHERE saledt IS NULL OR day IS NOT NULL
)
SELECT 1 AS step_no, 'read' AS step_name, count(*) AS row_count,
       count(DISTINCT objectid) AS sale_count, count(DISTINCT parid) AS parcel_count
FROM fairfax_sales
UNION ALL SELECT 2, 'verified', count(*), count(DISTINCT objectid), count(DISTINCT parid)
FROM verified
UNION ALL SELECT 3, 'with_point', count(*), count(DISTINCT objectid), count(DISTINCT parid)
FROM with_point
UNION ALL SELECT 4, 'with_dwelling', count(*), count(DISTINCT objectid), count(DISTINCT parid)
FROM with_dwelling
UNION ALL SELECT 5, 'in_band', count(*), count(DISTINCT objectid), count(DISTINCT parid)
FROM in_band
UNION ALL SELECT 6, 'date_checked', count(*), count(DISTINCT objectid), count(DISTINCT parid)
FROM date_checked
