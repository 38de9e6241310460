-- The indicators that come out empty for a geo.
-- Uses: indicator_months
WITH supplied (indicator, geo, n) AS (
    SELECT 'inflation_yoy', geo, count(*) FROM cpi_cube GROUP BY ALL
    UNION ALL SELECT 'unemployment_rate', geo, count(*) FROM labour_cube GROUP BY ALL
    UNION ALL SELECT 'gdp_growth_mom', geo, count(*) FROM gdp_cube GROUP BY ALL
    UNION ALL SELECT 'consumer_confidence', ref_area, count(*) FROM sdmx_obs GROUP BY ALL
    UNION ALL SELECT 'policy_rate_monthly', geo, count(*) FROM policy_daily GROUP BY ALL
    UNION ALL SELECT 'yield_curve_slope', geo, count(*) FROM yields_daily GROUP BY ALL
    UNION ALL SELECT 'volatility_monthly', geo, count(*) FROM volatility_daily GROUP BY ALL
),
expected AS (
    SELECT geo, unnest([
        'inflation_yoy', 'unemployment_rate', 'gdp_growth_mom', 'consumer_confidence',
        'policy_rate_monthly', 'yield_curve_slope', 'volatility_monthly'
    ]) AS indicator
    FROM (SELECT DISTINCT geo FROM supplied)
)
SELECT
    geo, indicator, CASE WHEN n IS NULL THEN 'no_source_rows' ELSE 'nothing_selected' END AS reason,
    coalesce(n, 0) AS n_source_rows
FROM expected LEFT JOIN supplied USING (geo, indicator) ANTI JOIN indicator_months USING (geo, indicator)
