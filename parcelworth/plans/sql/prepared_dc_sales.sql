WITH homes AS (
    SELECT 'house' AS kind, h.* REPLACE (CAST(h.usecode AS VARCHAR) AS usecode),
           p.address, p.residential_type, p.latitude, p.longitude
    FROM dc_houses h
    JOIN dc_address_points p ON p.ssl = h.ssl
    UNION ALL BY NAME
    SELECT 'condo' AS kind, c.*, c.living_gba AS gba,
           u.full_address AS address, p.residential_type, p.latitude, p.longitude
    FROM dc_condos c
    JOIN dc_residential_units u ON u.condo_ssl = c.ssl
    JOIN dc_address_points p ON p.address = u.primary_address
    WHERE p.residential_type = 'RESIDENTIAL'
)
SELECT kind, objectid, ssl, address, residential_type, qualified, d.day AS saledate, price,
       latitude, longitude, bathrm, hf_bathrm, rooms, bedrm, nullif(ayb, 0) AS ayb, yr_rmdl,
       nullif(eyb, 0) AS eyb, stories, gba, grade, cndtn, kitchens, fireplaces, landarea,
       num_units, heat, roof, extwall, intwall, ac = 'Y' AS ac, usecode
FROM homes
LEFT JOIN {{slash_dates}} d ON d.text = homes.saledate
WHERE qualified = 'Q' AND price > 100000 AND price < 2000000
  AND (homes.saledate IS NULL OR d.day IS NOT NULL)
