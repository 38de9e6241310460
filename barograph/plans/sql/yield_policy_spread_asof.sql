-- The two-year yield over the policy rate last quoted.
-- Uses: yield_rows, policy_days
SELECT y.*, p.day AS policy_date, p.rate AS policy_rate_pct, yld_2y_pct - p.rate AS spread_pct
FROM (
    SELECT geo, date, max(short_yield) AS yld_2y_pct
    FROM yield_rows
    WHERE date >= DATE '1990-01-01' AND short_yield IS NOT NULL
    GROUP BY ALL
) y
ASOF LEFT JOIN policy_days p ON p.geo = y.geo AND y.date >= p.day
