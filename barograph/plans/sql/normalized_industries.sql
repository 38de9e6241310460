-- Industry labels and their normal form.
SELECT DISTINCT geo, naics, lower(trim(trim(naics, E' \t\r\n'), '"')) AS label FROM gdp_cube
