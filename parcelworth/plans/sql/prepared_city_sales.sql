SELECT file_path, row_no, s.bbl,
       CAST(try_strptime(s.sale_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS sale_date,
       price AS sale_price, nullif(yearbuilt, 0) AS yearbuilt, nullif(yearalter1, 0) AS yearalter1,
       nullif(yearalter2, 0) AS yearalter2, landuse, ltdheight, bldgclass
FROM {{residential_city_sales}} s
JOIN nyc_tax_lots l ON l.bbl = s.bbl
WHERE price > 100000 AND price < 2000000
  AND (s.sale_date IS NULL
       OR regexp_full_match(s.sale_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
          AND try_strptime(s.sale_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
