-- The panel in long form, turned so that higher means more stress.
-- Uses: indicator_panel
SELECT
    geo, date,
    unnest([
        'cpi_stress', 'unemp_stress', 'gdp_stress', 'cci_stress', 'policy_stress', 'slope_stress', 'vix_stress'
    ]) AS component,
    unnest([
        cpi_inflation_yoy_pct, unemployment_rate_sa_pct, -real_gdp_growth_mom_pct, -consumer_confidence_index,
        policy_rate_pct, -yield_curve_slope_10y_2y_pct, vix_monthly
    ]) AS value
FROM indicator_panel
