WITH numbers AS (
    SELECT kind,
           CAST(COLUMNS(* EXCLUDE (kind, objectid, ssl, address, residential_type, qualified,
                                   saledate, price, heat, roof, extwall, intwall, ac, usecode))
                AS DOUBLE)
    FROM {{prepared_dc_sales}}
), cells AS (
    SELECT kind, predictor, CASE WHEN NOT isnan(number) THEN number END AS value
    FROM numbers UNPIVOT INCLUDE NULLS (number FOR predictor IN (COLUMNS(* EXCLUDE kind)))
)
SELECT kind, predictor, count(*) AS row_count, count(*) - count(value) AS missing_count,
       count(*) FILTER (value = 0) AS zero_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM cells
GROUP BY kind, predictor
