-- The indices, standardised on the months so far.
-- Uses: signed_components
WITH standardised AS (
    SELECT
        *, component IN ('cpi_stress', 'unemp_stress', 'gdp_stress', 'cci_stress') AS is_macro,
        CASE WHEN count(value) OVER w >= 24 AND min(value) OVER w < max(value) OVER w
             THEN (value - avg(value) OVER w) / stddev_pop(value) OVER w END AS z
    FROM signed_components
    WINDOW w AS (PARTITION BY geo, component ORDER BY date)
)
SELECT
    geo, date, avg(z) FILTER (is_macro) AS macro_stress_index, avg(z) FILTER (NOT is_macro) AS financial_stress_index,
    0.6 * macro_stress_index + 0.4 * financial_stress_index AS overall_stress_index
FROM standardised
GROUP BY geo, date
HAVING count(z) = 7
