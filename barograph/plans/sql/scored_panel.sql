-- Every panel month with its z-scores and indices, null where undefined.
-- Uses: signed_components
WITH standardised AS (
    SELECT
        *,
        CASE WHEN min(value) OVER w < max(value) OVER w
             THEN (value - avg(value) OVER w) / stddev_pop(value) OVER w END AS z
    FROM signed_components
    WINDOW w AS (PARTITION BY geo, component)
)
SELECT
    geo, date,
    max(z) FILTER (component = 'cpi_stress') AS z_cpi_stress,
    max(z) FILTER (component = 'unemp_stress') AS z_unemp_stress,
    max(z) FILTER (component = 'gdp_stress') AS z_gdp_stress,
    max(z) FILTER (component = 'cci_stress') AS z_cci_stress,
    (z_cpi_stress + z_unemp_stress + z_gdp_stress + z_cci_stress) / 4 AS macro_stress_index,
    max(z) FILTER (component = 'policy_stress') AS z_policy_stress,
    max(z) FILTER (component = 'slope_stress') AS z_slope_stress,
    max(z) FILTER (component = 'vix_stress') AS z_vix_stress,
    (z_policy_stress + z_slope_stress + z_vix_stress) / 3 AS financial_stress_index,
    0.6 * macro_stress_index + 0.4 * financial_stress_index AS overall_stress_index
FROM standardised
GROUP BY geo, date
