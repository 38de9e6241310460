-- The indices of the countries of a million people or more, standardised on the months from 2015.
-- Uses: signed_components
WITH standardised AS (
    SELECT
        geo, date, component IN ('cpi_stress', 'unemp_stress', 'gdp_stress', 'cci_stress') AS is_macro,
        CASE WHEN min(value) OVER w < max(value) OVER w
             THEN (value - avg(value) OVER w) / stddev_pop(value) OVER w END AS z
    FROM signed_components
    WHERE date >= '2015-01-01' AND geo IN (SELECT geo FROM areas WHERE area_kind = 'country' AND population >= 1000000)
    WINDOW w AS (PARTITION BY geo, component)
)
SELECT
    geo, date,
    avg(z) FILTER (is_macro) AS macro_stress_index,
    avg(z) FILTER (NOT is_macro) AS financial_stress_index,
    0.6 * macro_stress_index + 0.4 * financial_stress_index AS overall_stress_index
FROM standardised
GROUP BY geo, date
HAVING count(z) = 7
