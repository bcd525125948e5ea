WITH sales AS {{prepared_dc_sales}}, folds AS (
    SELECT fold, (SELECT max(saledate) FROM sales) - to_train_end AS train_end,
           (SELECT max(saledate) FROM sales) - to_test_end AS test_end
    FROM {{fold_offsets}}
)
SELECT fold, 'train' AS dataset, count(saledate) AS row_count,
       min(saledate) AS first_date, max(saledate) AS last_date
FROM folds LEFT JOIN sales ON saledate <= train_end
GROUP BY fold
UNION ALL
SELECT fold, 'test', count(saledate), min(saledate), max(saledate)
FROM folds LEFT JOIN sales ON saledate BETWEEN train_end AND test_end
GROUP BY fold
