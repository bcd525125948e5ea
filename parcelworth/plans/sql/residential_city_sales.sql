SELECT *,
       CASE WHEN regexp_full_match(digits, '\d{1,15}') THEN CAST(digits AS BIGINT) END AS bbl,
       CASE WHEN regexp_full_match(sale_price, '-?\d+(\.\d+)?')
            THEN CAST(sale_price AS DOUBLE) END AS price
FROM (
    SELECT *, borough || repeat('0', 5 - length(block)) || block
                      || repeat('0', 4 - length(lot)) || lot AS digits
    FROM {{stacked_workbook_sales}}
    WHERE regexp_matches(tax_class, '[12]')
)
