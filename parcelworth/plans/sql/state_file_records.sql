-- Every record of the state's files as a list of fields. Record 0 is the header.
WITH texts AS (
    SELECT file_path,
           array_to_string(
               [chr(CAST('0x' || byte AS INTEGER))
                FOR byte IN regexp_extract_all(hex(file_bytes), '..')], '') AS text
    FROM sale_files
    WHERE regexp_full_match(file_path, 'nys/[^/]*\.CSV')
), split AS (
    SELECT file_path, regexp_extract_all(text, '(?:"[^"]*"|[^"\r\n])+') AS records FROM texts
), records AS (
    SELECT file_path, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS row_no
    FROM split
)
SELECT file_path, CAST(row_no AS INTEGER) AS row_no,
       [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1)] AS fields
FROM records
