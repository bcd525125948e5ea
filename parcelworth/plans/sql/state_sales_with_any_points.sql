SELECT s.*, lower(county_name || ' ' || street_nbr || ' ' || street_name) AS joinkey,
       p.objectid AS point_id, latitude, longitude
FROM {{state_sales}} s
LEFT JOIN nys_address_points p
  ON lower(county_name || ' ' || street_nbr || ' ' || street_name)
   = lower(countyname || ' ' || addressnumber || ' ' || streetname || ' ' || posttype)
