SELECT file_path, min(row_no) AS header_row,
       [regexp_replace(name, '^\s+|\s+$', '', 'g') FOR name IN arg_min(cells, row_no)] AS names
FROM workbook_rows
WHERE contains(cells[1], 'BOROUGH')
GROUP BY file_path
