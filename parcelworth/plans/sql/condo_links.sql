WITH pairs AS (
    SELECT condo_ssl, residential_type
    FROM dc_residential_units JOIN dc_address_points ON address = primary_address
), counted AS (
    SELECT objectid, ssl,
           (SELECT count(*) FROM dc_residential_units WHERE condo_ssl = c.ssl) AS unit_count,
           (SELECT count(*) FROM pairs WHERE condo_ssl = c.ssl) AS point_count,
           (SELECT count(*) FROM pairs WHERE condo_ssl = c.ssl AND residential_type = 'RESIDENTIAL')
               AS residential_count
    FROM (SELECT DISTINCT objectid, ssl FROM dc_condos) c
)
SELECT *, CASE WHEN unit_count = 0 THEN 'no_unit'
               WHEN point_count = 0 THEN 'no_point'
               WHEN residential_count = 0 THEN 'not_residential'
               WHEN residential_count = 1 THEN 'linked'
               ELSE 'multiplied' END AS status
FROM counted
