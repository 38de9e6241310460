-- The days on which the policy rate moved.
-- Uses: policy_days
SELECT
    *, new_rate_pct - old_rate_pct AS change_pct,
    (lead(date) OVER (PARTITION BY geo ORDER BY date) - date)::INT AS days_held
FROM (
    SELECT geo, day AS date, lag(rate) OVER (PARTITION BY geo ORDER BY day) AS old_rate_pct, rate AS new_rate_pct
    FROM policy_days
)
WHERE old_rate_pct <> new_rate_pct
