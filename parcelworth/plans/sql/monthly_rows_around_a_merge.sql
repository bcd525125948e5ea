WITH arrivals AS (
    SELECT objectid AS sale_id,
           date_trunc('month', make_timestamp(epoch_us(recorded_at))) AS recorded_month,
           recorded_month = max(recorded_month) OVER () AS delivered
    FROM fairfax_sales
)
SELECT CAST(date_trunc('month', saledt) AS DATE) AS sale_month,
       count(*) FILTER (NOT delivered) AS rows_before,
       count(*) FILTER (delivered) AS rows_added,
       count(*) AS rows_after
FROM {{prepared_fairfax_sales}}
JOIN arrivals USING (sale_id)
GROUP BY sale_month
