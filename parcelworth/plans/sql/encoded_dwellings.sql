WITH cells AS (
    SELECT objectid AS dwelling_id, column_name, level_value
    FROM (SELECT *, user13_desc AS roof FROM fairfax_dwellings)
    UNPIVOT INCLUDE NULLS (level_value FOR column_name
                           IN (grade_desc, roof, bsmt_desc, cdu_desc, extwall_desc, heat_desc))
)
SELECT dwelling_id,
       coalesce(list_sort(list(c.column_name || '_' || coalesce(c.level_value, 'null'))
                          FILTER (NOT dropped)), []) AS indicators,
       coalesce(list_sort(list(c.column_name) FILTER (dropped IS NULL)), []) AS unseen_columns
FROM cells c
LEFT JOIN {{fairfax_levels}} l
  ON l.column_name = c.column_name AND l.level_value IS NOT DISTINCT FROM c.level_value
GROUP BY dwelling_id
