SELECT objectid, nullif(propdesc, '') AS propdesc, totsalprice, year_built,
       nullif(pin_num, '') AS pin_num
FROM wake_parcels
