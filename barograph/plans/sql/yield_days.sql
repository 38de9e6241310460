-- The two yields of each day from 1990 on that quotes both.
-- Uses: yield_rows
SELECT geo, date AS day, short_yield, long_yield, long_yield - short_yield AS slope
FROM yield_rows
WHERE date >= DATE '1990-01-01' AND short_yield IS NOT NULL AND long_yield IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY geo, date ORDER BY short_yield DESC, long_yield DESC) = 1
