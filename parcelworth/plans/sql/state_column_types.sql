WITH header AS (
    SELECT unnest(['swis_code', 'county_name', 'street_nbr', 'street_name', 'prop_class',
                   'total_av', 'sale_date', 'sale_price', 'remarks']) AS column_name,
           CAST(unnest(range(1, 10)) AS INTEGER) AS column_no
), cells AS (
    UNPIVOT {{state_sales}} ON COLUMNS(* EXCLUDE (file_path, row_no))
    INTO NAME column_name VALUE text
)
SELECT column_name, column_no, count(text) AS filled,
       count(*) FILTER (regexp_full_match(text, '-?\d{1,18}')) AS whole_values,
       count(*) FILTER (regexp_full_match(text, '-?(\d{19,}|\d+\.\d+)')) AS decimal_values,
       CASE WHEN filled = 0 OR whole_values + decimal_values < filled THEN 'string'
            WHEN decimal_values > 0 THEN 'double'
            ELSE 'bigint' END AS inferred_type
FROM header
LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_no
