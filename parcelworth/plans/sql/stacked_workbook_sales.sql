SELECT file_path, row_no,
       cells[list_position(names, 'BOROUGH')] AS borough,
       cells[list_position(names, 'NEIGHBORHOOD')] AS neighborhood,
       cells[list_position(names, 'BLOCK')] AS block,
       cells[list_position(names, 'LOT')] AS lot,
       cells[list_position(names, 'UNIT NUMBER')] AS unit_number,
       cells[list_position(names, 'GROSS SQUARE FEET')] AS gross_square_feet,
       cells[list_position(names, 'TAX CLASS AT TIME OF SALE')] AS tax_class,
       cells[list_position(names, 'SALE PRICE')] AS sale_price,
       cells[list_position(names, 'SALE DATE')] AS sale_date
FROM workbook_rows
JOIN {{workbook_headers}} USING (file_path)
WHERE row_no > header_row
