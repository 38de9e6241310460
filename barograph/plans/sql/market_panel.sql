-- The months that all three market indicators have.
-- Uses: policy_rate_monthly, yield_curve_slope, volatility_monthly
SELECT * FROM policy_rate_monthly JOIN yield_curve_slope USING (geo, date) JOIN volatility_monthly USING (geo, date)
