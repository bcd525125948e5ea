SELECT lower(county_name) AS county, count(*) AS sale_count,
       count(*) FILTER (joinkey IS NULL) AS no_key,
       count(*) FILTER (joinkey IS NOT NULL AND points = 0) AS no_match,
       count(*) FILTER (points = 1) AS one_match,
       count(*) FILTER (points > 1) AS many_matches
FROM (
    SELECT file_path, row_no, county_name, joinkey, count(point_id) AS points
    FROM {{state_sales_with_any_points}}
    GROUP BY ALL
)
GROUP BY county
