WITH files AS (
    SELECT file_path, nullif(min(file_path) OVER (PARTITION BY file_bytes), file_path) AS copy_of
    FROM sale_files
    WHERE regexp_full_match(file_path, 'nys/[^/]*\.CSV')
), records AS (
    SELECT file_path, row_no,
           len(fields) - first_value(len(fields)) OVER (PARTITION BY file_path ORDER BY row_no)
               AS surplus
    FROM {{state_file_records}}
)
SELECT file_path,
       CASE WHEN count(row_no) = 0 THEN 'empty'
            WHEN file_path IN {{standard_state_files}} THEN 'ok'
            ELSE 'bad_header' END AS status,
       count(*) FILTER (row_no > 0) AS records,
       count(*) FILTER (surplus > 0) AS long_records,
       count(*) FILTER (surplus < 0) AS short_records,
       copy_of
FROM files
LEFT JOIN records USING (file_path)
GROUP BY file_path, copy_of
