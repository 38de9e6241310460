-- The policy rate at each month's end.
-- Uses: policy_days
SELECT geo, date_trunc('month', day)::DATE AS date, arg_max(rate, day) AS policy_rate_pct FROM policy_days GROUP BY ALL
