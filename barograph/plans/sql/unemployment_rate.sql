-- The headline unemployment rate.
-- Uses: chosen_unemployment_rows
SELECT geo, date, max(value) AS unemployment_rate_sa_pct FROM chosen_unemployment_rows GROUP BY geo, date
