WITH members AS (
    SELECT region, fold, price, sale_date <= latest - to_train_end AS train,
           sale_date >= latest - to_train_end AS test
    FROM (SELECT *, max(sale_date) OVER (PARTITION BY region) AS latest
          FROM {{sales_of_all_regions}})
    JOIN {{fold_offsets}} ON sale_date <= latest - to_test_end
)
SELECT region, fold, count(*) FILTER (train) AS train_rows, count(*) FILTER (test) AS test_rows,
       any_value(mean) AS prediction,
       avg(abs(price - mean) / price) FILTER (train) AS train_mape,
       avg(abs(price - mean) / price) FILTER (test) AS test_mape
FROM (SELECT *, avg(price) FILTER (train) OVER (PARTITION BY region, fold) AS mean FROM members)
GROUP BY region, fold
HAVING train_rows > 0 AND test_rows > 0
