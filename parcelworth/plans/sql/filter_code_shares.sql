WITH codes(source_table, column_name, code) AS (
    SELECT 'dc_houses', 'qualified', qualified FROM dc_houses
    UNION ALL SELECT 'dc_houses', 'ac', ac FROM dc_houses
    UNION ALL SELECT 'dc_condos', 'qualified', qualified FROM dc_condos
    UNION ALL SELECT 'dc_condos', 'ac', ac FROM dc_condos
    UNION ALL SELECT 'dc_address_points', 'residential_type', residential_type
    FROM dc_address_points
)
SELECT source_table, column_name, code, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY source_table, column_name) AS share
FROM codes
GROUP BY source_table, column_name, code
