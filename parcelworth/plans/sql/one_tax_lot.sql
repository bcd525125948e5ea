SELECT bbl, borocode, block, lot, address, yearbuilt, yearalter1, yearalter2, landuse, ltdheight,
       bldgclass
FROM nyc_tax_lots
WHERE borocode = 5 AND block = 5742 AND lot = 1008
