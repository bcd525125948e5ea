WITH sales AS (
    SELECT *, avg(price) OVER () AS p FROM {{prepared_fairfax_sales}}
), numbers AS (
    SELECT CAST((p - price) / sqrt(p) AS DECIMAL(30, 12)) AS g,
           CAST((p + price) / (2 * sqrt(p)) AS DECIMAL(30, 12)) AS h,
           CAST(COLUMNS(['x', 'y', 'yrblt', 'effyr', 'yrremod', 'rmbed', 'fixbath', 'fixhalf',
                         'recromarea', 'wbfp_pf', 'bsmtcar', 'sfla']) AS DOUBLE)
    FROM sales
), per_value AS (
    SELECT predictor, CASE WHEN NOT isnan(number) THEN number END AS threshold,
           count(*) AS n, sum(g) AS g, sum(h) AS h
    FROM numbers UNPIVOT INCLUDE NULLS (number FOR predictor IN (COLUMNS(* EXCLUDE (g, h))))
    GROUP BY predictor, threshold
), sides AS (
    SELECT predictor, threshold, missing_left,
           sum(n) OVER below AS left_n, sum(g) OVER below AS left_g, sum(h) OVER below AS left_h,
           sum(n) OVER whole AS all_n, sum(g) OVER whole AS all_g, sum(h) OVER whole AS all_h
    FROM (SELECT *, unnest([false, true]) AS missing_left FROM per_value)
    WINDOW whole AS (PARTITION BY predictor, missing_left),
           below AS (PARTITION BY predictor, missing_left
                     ORDER BY (threshold IS NULL) <> missing_left, threshold
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT predictor, threshold, missing_left,
       left_g ** 2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1)
           - all_g ** 2 / (all_h + 1) AS gain,
       CAST(left_n AS BIGINT) AS left_rows, CAST(all_n - left_n AS BIGINT) AS right_rows
FROM sides
WHERE threshold IS NOT NULL AND gain > 0
QUALIFY row_number() OVER (PARTITION BY predictor ORDER BY gain DESC, threshold, missing_left) = 1
