WITH tested AS (
    SELECT fold, totsalprice AS price,
           CASE WHEN isfinite(total_value) AND total_value > 0 THEN total_value END AS assessed
    FROM {{wake_fold_members}}
    JOIN wake_parcels ON objectid = parcel_id
    WHERE dataset = 'test'
)
SELECT fold, count(*) AS test_rows, count(assessed) AS scored_rows,
       avg(abs(price - assessed) / price) AS mape,
       median(abs(price - assessed) / price) AS median_error,
       median(assessed / price) AS median_ratio
FROM tested
GROUP BY fold
