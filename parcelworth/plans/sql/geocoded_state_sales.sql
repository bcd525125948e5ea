SELECT * FROM {{state_sales_with_any_points}} WHERE point_id IS NOT NULL
