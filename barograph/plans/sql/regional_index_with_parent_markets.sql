-- The indices of areas that borrow confidence and markets from above.
-- Uses: area_chains, inflation_yoy, unemployment_rate, gdp_growth_mom, consumer_confidence, policy_rate_monthly
-- Uses: yield_curve_slope, volatility_monthly
WITH lendable AS (
    SELECT 4 AS part, geo, date, -consumer_confidence_index AS value FROM consumer_confidence
    UNION ALL SELECT 5, geo, date, policy_rate_pct FROM policy_rate_monthly
    UNION ALL SELECT 6, geo, date, -yield_curve_slope_10y_2y_pct FROM yield_curve_slope
    UNION ALL SELECT 7, geo, date, vix_monthly FROM volatility_monthly
),
lenders AS (
    SELECT part, area_chains.geo AS borrower, arg_min(ancestor, depth) AS geo
    FROM area_chains JOIN (SELECT DISTINCT part, geo AS ancestor FROM lendable) USING (ancestor)
    GROUP BY part, area_chains.geo
),
aligned AS (
    SELECT *
    FROM (
        SELECT 1 AS part, geo, date, cpi_inflation_yoy_pct AS value FROM inflation_yoy
        UNION ALL SELECT 2, geo, date, unemployment_rate_sa_pct FROM unemployment_rate
        UNION ALL SELECT 3, geo, date, -real_gdp_growth_mom_pct FROM gdp_growth_mom
        UNION ALL SELECT part, borrower, date, value FROM lenders JOIN lendable USING (part, geo)
    )
    QUALIFY count(*) OVER (PARTITION BY geo, date) = 7
),
standardised AS (
    SELECT
        *,
        CASE WHEN min(value) OVER w < max(value) OVER w
             THEN (value - avg(value) OVER w) / stddev_pop(value) OVER w END AS z
    FROM aligned
    WINDOW w AS (PARTITION BY geo, part)
)
SELECT
    geo, date, avg(z) FILTER (part <= 4) AS macro_stress_index, avg(z) FILTER (part > 4) AS financial_stress_index,
    0.6 * macro_stress_index + 0.4 * financial_stress_index AS overall_stress_index
FROM standardised
GROUP BY geo, date
HAVING count(z) = 7
