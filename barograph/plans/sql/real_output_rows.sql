-- The valid rows of real, seasonally adjusted output.
-- Uses: gdp_rows
SELECT geo, naics, date, value
FROM gdp_rows
WHERE seasonal_adjustment ILIKE '%Seasonally adjusted%' AND prices ILIKE '%Chained%'
  AND estimates ILIKE '%Gross domestic product at basic prices%' AND date IS NOT NULL AND value IS NOT NULL
