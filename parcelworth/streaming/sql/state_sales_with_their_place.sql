SELECT file_path, row_no, joinkey, sale_date, sale_price, point_id, latitude, longitude
FROM {{state_sales_with_any_points}}
