WITH labelled AS (
    SELECT *, ['heat_' || coalesce(CAST(heat AS VARCHAR), 'null'),
               'roof_' || coalesce(CAST(roof AS VARCHAR), 'null'),
               'extwall_' || coalesce(CAST(extwall AS VARCHAR), 'null'),
               'intwall_' || coalesce(CAST(intwall AS VARCHAR), 'null'),
               'ac_' || coalesce(CAST(ac AS VARCHAR), 'null'),
               'usecode_' || coalesce(usecode, 'null')] AS labels
    FROM {{prepared_dc_sales}}
), with_first AS (
    SELECT *, first_value(labels) OVER (ORDER BY kind DESC, objectid) AS dropped FROM labelled
)
SELECT kind, objectid, price, saledate, CAST(saledate - DATE '1970-01-01' AS DOUBLE) AS sale_day,
       CAST(COLUMNS(['latitude', 'longitude', 'bathrm', 'hf_bathrm', 'rooms', 'bedrm', 'ayb',
                     'yr_rmdl', 'eyb', 'stories', 'gba', 'grade', 'cndtn', 'kitchens',
                     'fireplaces', 'landarea', 'num_units']) AS DOUBLE),
       list_sort([name FOR name IN labels IF NOT list_contains(dropped, name)]) AS indicators
FROM with_first
