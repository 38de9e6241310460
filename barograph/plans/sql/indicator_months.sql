-- The geos and months of each indicator.
-- Uses: inflation_yoy, unemployment_rate, gdp_growth_mom, consumer_confidence, policy_rate_monthly
-- Uses: yield_curve_slope, volatility_monthly
SELECT 'inflation_yoy' AS indicator, geo, date FROM inflation_yoy
UNION ALL SELECT 'unemployment_rate', geo, date FROM unemployment_rate
UNION ALL SELECT 'gdp_growth_mom', geo, date FROM gdp_growth_mom
UNION ALL SELECT 'consumer_confidence', geo, date FROM consumer_confidence
UNION ALL SELECT 'policy_rate_monthly', geo, date FROM policy_rate_monthly
UNION ALL SELECT 'yield_curve_slope', geo, date FROM yield_curve_slope
UNION ALL SELECT 'volatility_monthly', geo, date FROM volatility_monthly
