-- The policy rate of each quoted day from 1990 on.
-- Uses: policy_rows
SELECT geo, date AS day, max(rate) AS rate
FROM policy_rows
WHERE date >= DATE '1990-01-01' AND rate IS NOT NULL
GROUP BY geo, date
