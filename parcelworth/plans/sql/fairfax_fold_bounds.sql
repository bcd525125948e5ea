WITH latest AS (SELECT max(saledt) FROM {{prepared_fairfax_sales}})
SELECT fold, CAST((FROM latest) - to_train_end AS DATE) AS train_end,
       CAST((FROM latest) - to_test_end AS DATE) AS test_end
FROM {{fold_offsets}}
