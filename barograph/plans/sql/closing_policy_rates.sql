-- The policy rate at each month's end.
-- Uses: policy_rate_monthly
SELECT * FROM policy_rate_monthly
