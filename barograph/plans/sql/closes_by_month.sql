-- Valid closes and their months.
-- Uses: volatility_rows
SELECT geo, date, value, date_trunc('month', date)::DATE AS month
FROM volatility_rows
WHERE date IS NOT NULL AND value IS NOT NULL
