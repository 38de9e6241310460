-- The rows from which consumer confidence is taken.
-- Uses: sdmx_rows
SELECT geo, date, value
FROM sdmx_rows
WHERE freq = 'M' AND measure = 'LOCOSP' AND unit_measure = 'IX' AND activity = '_Z' AND adjustment = 'NOR'
  AND transformation = 'IX' AND time_horiz = '_Z' AND methodology = 'H'
  AND date >= DATE '1990-01-01' AND value IS NOT NULL
