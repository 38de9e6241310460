-- The signed components side by side.
-- Uses: indicator_panel
SELECT
    geo, date, cpi_inflation_yoy_pct AS cpi_stress, unemployment_rate_sa_pct AS unemp_stress,
    -real_gdp_growth_mom_pct AS gdp_stress, -consumer_confidence_index AS cci_stress, policy_rate_pct AS policy_stress,
    -yield_curve_slope_10y_2y_pct AS slope_stress, vix_monthly AS vix_stress
FROM indicator_panel
