-- The indices when all closes together make one volatility series, matched to every geo by month alone.
-- Uses: inflation_yoy, unemployment_rate, gdp_growth_mom, consumer_confidence, policy_rate_monthly
-- Uses: yield_curve_slope, volatility_rows
WITH world AS (
    SELECT
        date_trunc('month', day)::DATE AS date,
        CASE WHEN min(value) = max(value) THEN min(value) ELSE avg(value) END AS vix_monthly
    FROM (SELECT date AS day, value FROM volatility_rows WHERE date IS NOT NULL AND value IS NOT NULL)
    GROUP BY ALL
), signed AS (
    SELECT
        geo, date, vix_monthly, unnest(range(7)) AS slot,
        unnest([
            cpi_inflation_yoy_pct, unemployment_rate_sa_pct, -real_gdp_growth_mom_pct, -consumer_confidence_index,
            policy_rate_pct, -yield_curve_slope_10y_2y_pct, vix_monthly
        ]) AS value
    FROM inflation_yoy
    JOIN unemployment_rate USING (geo, date)
    JOIN gdp_growth_mom USING (geo, date)
    JOIN consumer_confidence USING (geo, date)
    JOIN policy_rate_monthly USING (geo, date)
    JOIN yield_curve_slope USING (geo, date)
    LEFT JOIN world USING (date)
    WHERE date BETWEEN (SELECT min(date) FROM world) AND (SELECT max(date) FROM world)
), standardised AS (
    SELECT
        *,
        CASE WHEN min(value) OVER w < max(value) OVER w
             THEN (value - avg(value) OVER w) / stddev_pop(value) OVER w END AS z
    FROM signed
    WINDOW w AS (PARTITION BY geo, slot)
)
SELECT
    geo, date, vix_monthly,
    max(z) FILTER (slot = 6) AS z_vix_stress,
    avg(z) FILTER (slot < 4) AS macro_stress_index,
    avg(z) FILTER (slot >= 4) AS financial_stress_index,
    0.6 * macro_stress_index + 0.4 * financial_stress_index AS overall_stress_index
FROM standardised
GROUP BY geo, date, vix_monthly
HAVING count(z) = 7
