WITH sales(source_table, objectid, parcel, text, price) AS (
    SELECT 'dc_houses', objectid, ssl, saledate, price FROM dc_houses
    UNION ALL SELECT 'dc_condos', objectid, ssl, saledate, price FROM dc_condos
    UNION ALL SELECT 'fairfax_sales', objectid, parid, saledt, price FROM fairfax_sales
    UNION ALL SELECT 'wake_parcels', objectid, pin_num, sale_date, totsalprice FROM wake_parcels
)
SELECT source_table, objectid, 'padded_parcel' AS problem, parcel AS raw_value
FROM sales WHERE parcel LIKE ' %' OR parcel LIKE '% '
UNION ALL
SELECT source_table, objectid, 'no_parcel', NULL FROM sales WHERE coalesce(parcel, '') = ''
UNION ALL
SELECT source_table, objectid, 'no_date', NULL FROM sales WHERE text IS NULL
UNION ALL
SELECT source_table, objectid, 'bad_date', text
FROM sales ANTI JOIN {{slash_dates}} USING (text) WHERE text IS NOT NULL
UNION ALL
SELECT source_table, objectid, 'no_price', NULL FROM sales WHERE price IS NULL OR isnan(price)
