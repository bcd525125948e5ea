WITH lost AS (
    SELECT * FROM {{state_sales_with_any_points}} WHERE point_id IS NULL
), points AS (
    SELECT *, streetname || coalesce(' ' || posttype, '') AS street FROM nys_address_points
), words AS (
    SELECT street, [word FOR word IN string_split(replace(lower(street), '.', ''), ' ')
                    IF word <> ''] AS words
    FROM (SELECT street_name AS street FROM lost UNION SELECT street FROM points)
), tidied AS (
    SELECT street,
           array_to_string(list_append(words[:-2],
               CASE words[-1] WHEN 'street' THEN 'st' WHEN 'road' THEN 'rd' WHEN 'avenue' THEN 'ave'
                              WHEN 'drive' THEN 'dr' WHEN 'lane' THEN 'ln' WHEN 'court' THEN 'ct'
                              ELSE words[-1] END), ' ') AS tidy
    FROM words
    WHERE len(words) > 0
)
SELECT file_path, row_no, p.objectid AS point_id, CAST(a.tidy <> b.tidy AS INTEGER) AS edits,
       p.latitude, p.longitude
FROM lost s
JOIN points p ON lower(countyname) = lower(county_name)
             AND addressnumber = try_cast(regexp_extract(street_nbr, '^\d+') AS BIGINT)
JOIN tidied a ON a.street = s.street_name
JOIN tidied b ON b.street = p.street
-- DuckDB's levenshtein counts bytes, so each possible place of the edit is tried by hand.
WHERE list_bool_or([a.tidy[:i - 1] = b.tidy[:i - 1]
                    AND (a.tidy[i + 1:] IN (b.tidy[i + 1:], b.tidy[i:])
                         OR a.tidy[i:] = b.tidy[i + 1:])
                    FOR i IN range(1, length(a.tidy) + 2)])
QUALIFY row_number() OVER (PARTITION BY file_path, row_no ORDER BY edits, p.objectid) = 1
