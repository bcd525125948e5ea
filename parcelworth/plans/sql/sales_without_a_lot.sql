SELECT file_path, row_no, borough, block, lot, bbl, sale_price, sale_date
FROM {{residential_city_sales}} s
WHERE NOT EXISTS (SELECT 1 FROM nyc_tax_lots l WHERE l.bbl = s.bbl)
