-- One value per output series and month.
-- Uses: gdp_rows
SELECT geo, vector_id, date, max(value) AS value
FROM gdp_rows
WHERE date IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
