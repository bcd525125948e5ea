-- How far before the latest sale each fold's test month starts and ends.
SELECT CAST(i AS INTEGER) AS fold, to_months(i) AS to_train_end, to_months(i - 1) AS to_test_end
FROM range(1, 10) AS numbers(i)
