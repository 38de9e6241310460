-- The three market indicators in every month that any of them has.
-- Uses: policy_rate_monthly, yield_curve_slope, quoted_volatility_months
SELECT
    geo, date, policy_rate_pct, yield_curve_slope_10y_2y_pct, vix_monthly,
    policy_rate_pct + yield_curve_slope_10y_2y_pct + vix_monthly IS NOT NULL AS is_complete
FROM policy_rate_monthly
FULL JOIN yield_curve_slope USING (geo, date)
FULL JOIN quoted_volatility_months USING (geo, date)
