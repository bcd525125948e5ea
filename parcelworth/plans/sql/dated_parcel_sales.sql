SELECT objectid, parid, day AS sale_date, price, recorded_at
FROM {{verified_fairfax_sales}}
WHERE price > 100000 AND price < 2000000 AND parid IS NOT NULL AND day IS NOT NULL
