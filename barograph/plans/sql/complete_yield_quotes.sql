-- The yield rows with a real day and both numbers.
-- Uses: yield_rows
SELECT geo, date, short_yield AS yld_2y, long_yield AS yld_10y
FROM yield_rows
WHERE date IS NOT NULL AND short_yield IS NOT NULL AND long_yield IS NOT NULL
