-- The month-end policy rate, without gaps.
-- Uses: policy_rate_monthly
SELECT geo, date, policy_rate_pct AS value
FROM (
    SELECT geo, unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date
    FROM policy_rate_monthly
    GROUP BY geo
)
LEFT JOIN policy_rate_monthly USING (geo, date)
