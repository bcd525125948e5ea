SELECT borough, count(*) AS sale_count, count(*) FILTER (l.bbl IS NULL) AS unmatched_count,
       count(DISTINCT file_path) AS file_count
FROM {{residential_city_sales}} s
LEFT JOIN (SELECT DISTINCT bbl FROM nyc_tax_lots) l ON l.bbl = s.bbl
GROUP BY borough
