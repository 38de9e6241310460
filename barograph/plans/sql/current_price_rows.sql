-- The valid rows of every current all-items price index.
-- Uses: cpi_rows
SELECT geo, uom, date, value
FROM cpi_rows
WHERE product = 'All-items' AND contains(uom, '=100') AND terminated_flag IS NULL
  AND date IS NOT NULL AND value IS NOT NULL
