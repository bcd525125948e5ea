SELECT column_name, level_value, count(*) AS row_count, min(place) = 1 AS dropped
FROM (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY sale_id, point_id, dwelling_id)
                  AS place
    FROM {{fairfax_category_values}}
)
GROUP BY column_name, level_value
