-- Percent change of the price index over twelve observations.
-- Uses: chosen_price_rows
SELECT
    geo, date,
    100 * (value / nullif(lag(value, 12) OVER (PARTITION BY geo ORDER BY date), 0) - 1) AS cpi_inflation_yoy_pct
FROM (SELECT geo, date, max(value) AS value FROM chosen_price_rows GROUP BY geo, date)
QUALIFY cpi_inflation_yoy_pct IS NOT NULL
