SELECT file_path, row_no, s.bbl, price AS sale_price,
       quantile_cont(price, 0.05) OVER () AS low_price,
       quantile_cont(price, 0.95) OVER () AS high_price
FROM {{residential_city_sales}} s
JOIN nyc_tax_lots l ON l.bbl = s.bbl
QUALIFY low_price < price AND price < high_price
