WITH sales AS {{prepared_fairfax_sales}}, located AS (
    SELECT * FROM sales
    WHERE rmbed IS NOT NULL AND isfinite(x) AND isfinite(y) AND NOT (x = 0 AND y = 0)
), offers AS (
    SELECT * FROM located
    WHERE saledt >= (SELECT max(saledt) FROM sales) - INTERVAL 12 MONTH
    QUALIFY row_number() OVER (PARTITION BY parid
                               ORDER BY saledt DESC, sale_id DESC, point_id, dwelling_id) = 1
), pairs AS (
    SELECT h.point_id, h.dwelling_id, o.sale_id, o.saledt, o.price,
           sqrt((h.x - o.x) * (h.x - o.x) + (h.y - o.y) * (h.y - o.y)) AS distance
    FROM (SELECT DISTINCT point_id, dwelling_id, parid, rmbed, x, y FROM located) h
    JOIN offers o ON o.rmbed = h.rmbed AND o.parid <> h.parid
)
SELECT point_id, dwelling_id,
       CAST(row_number() OVER (PARTITION BY point_id, dwelling_id ORDER BY distance, sale_id)
            AS INTEGER) AS place,
       sale_id AS comp_sale_id, saledt AS comp_saledt, price AS comp_price, distance
FROM pairs
WHERE distance <= 5280
QUALIFY place <= 5
