-- The coded rows whose period is a month.
-- Uses: sdmx_rows
SELECT * EXCLUDE (geo, date, day, value) FROM sdmx_rows WHERE date IS NOT NULL
