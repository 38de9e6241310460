-- Percent change of real output from one observation to the next.
-- Uses: chosen_output_rows
SELECT
    geo, date,
    100 * (value / nullif(lag(value, 1) OVER (PARTITION BY geo ORDER BY date), 0) - 1) AS real_gdp_growth_mom_pct
FROM (SELECT geo, date, max(value) AS value FROM chosen_output_rows GROUP BY geo, date)
QUALIFY real_gdp_growth_mom_pct IS NOT NULL
