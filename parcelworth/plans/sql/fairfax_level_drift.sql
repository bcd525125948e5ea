WITH levels AS (
    SELECT fold, column_name, level_value,
           count(*) FILTER (saledt <= train_end) AS train,
           count(*) FILTER (saledt >= train_end) AS test
    FROM {{fairfax_category_values}}
    JOIN {{fairfax_fold_bounds}} ON saledt <= test_end
    GROUP BY ALL
), totals AS (
    SELECT *, sum(train) OVER w AS train_rows, sum(test) OVER w AS test_rows
    FROM levels
    WINDOW w AS (PARTITION BY fold, column_name)
)
SELECT fold, column_name, sum(abs(train / train_rows - test / test_rows)) / 2 AS drift,
       count(*) FILTER (train = 0) AS new_levels,
       CAST(coalesce(sum(test) FILTER (train = 0), 0) AS BIGINT) AS new_level_rows
FROM totals
WHERE train_rows > 0 AND test_rows > 0
GROUP BY fold, column_name
