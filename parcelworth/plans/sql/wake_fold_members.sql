WITH sales AS {{prepared_wake_sales}}, folds AS (
    SELECT fold, CAST((SELECT max(sale_date) FROM sales) - to_train_end AS DATE) AS train_end,
           CAST((SELECT max(sale_date) FROM sales) - to_test_end AS DATE) AS test_end
    FROM {{fold_offsets}}
)
SELECT fold, 'train' AS dataset, parcel_id, point_id, sale_date, train_end, test_end
FROM sales JOIN folds ON sale_date <= train_end
UNION ALL
SELECT fold, 'test', parcel_id, point_id, sale_date, train_end, test_end
FROM sales JOIN folds ON sale_date BETWEEN train_end AND test_end
