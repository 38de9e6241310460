-- The months that all seven indicators have.
-- Uses: inflation_yoy, unemployment_rate, gdp_growth_mom, consumer_confidence, policy_rate_monthly
-- Uses: yield_curve_slope, volatility_monthly
SELECT *
FROM inflation_yoy
JOIN unemployment_rate USING (geo, date)
JOIN gdp_growth_mom USING (geo, date)
JOIN consumer_confidence USING (geo, date)
JOIN policy_rate_monthly USING (geo, date)
JOIN yield_curve_slope USING (geo, date)
JOIN volatility_monthly USING (geo, date)
