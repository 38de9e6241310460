-- The unemployment rate with its tier.
-- Uses: chosen_unemployment_rows
SELECT geo, tier, date, max(value) AS value FROM chosen_unemployment_rows GROUP BY ALL
