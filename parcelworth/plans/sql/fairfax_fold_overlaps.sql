SELECT fold, train_end, count(*) AS test_rows, count(DISTINCT sale_id) AS test_sales,
       count(*) FILTER (saledt = train_end) AS rows_in_both,
       count(*) FILTER (first_sold < train_end) AS rows_known_parcel
FROM (SELECT *, min(saledt) OVER (PARTITION BY parid) AS first_sold FROM {{prepared_fairfax_sales}})
JOIN {{fairfax_fold_bounds}} ON saledt BETWEEN train_end AND test_end
GROUP BY fold, train_end
