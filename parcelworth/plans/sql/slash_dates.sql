-- Every readable slash date in the extracts, with the day it stands for.
SELECT text, day
FROM (
    SELECT text, CAST(try_strptime(text, '%Y/%m/%d %H:%M:%S+00') AS DATE) AS day
    FROM (
        SELECT saledate AS text FROM dc_houses
        UNION SELECT saledate FROM dc_condos
        UNION SELECT saledt FROM fairfax_sales
        UNION SELECT sale_date FROM wake_parcels
    )
    WHERE regexp_full_match(text, '\d{4}/\d{1,2}/\d{1,2} \d{2}:\d{2}:\d{2}\+00')
)
WHERE year(day) >= 1
