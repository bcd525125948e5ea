SELECT file_path, row_no, fields[1] AS swis_code, fields[2] AS county_name, fields[3] AS street_nbr,
       fields[4] AS street_name, fields[5] AS prop_class, fields[6] AS total_av,
       fields[7] AS sale_date, fields[8] AS sale_price, fields[9] AS remarks
FROM {{state_file_records}}
WHERE row_no > 0 AND file_path IN {{standard_state_files}}
