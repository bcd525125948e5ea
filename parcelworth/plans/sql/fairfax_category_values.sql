SELECT sale_id, point_id, dwelling_id, saledt, column_name, level_value
FROM {{prepared_fairfax_sales}}
UNPIVOT INCLUDE NULLS (
    level_value FOR column_name IN (grade_desc, roof, bsmt_desc, cdu_desc, extwall_desc, heat_desc)
)
