SELECT file_path
FROM {{state_file_records}}
WHERE row_no = 0
  AND fields = ['swis_code', 'county_name', 'street_nbr', 'street_name', 'prop_class', 'total_av',
                'sale_date', 'sale_price', 'remarks']
