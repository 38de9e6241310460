-- The valid policy rates from 1990 on.
-- Uses: policy_rows
SELECT geo, date, rate AS value FROM policy_rows WHERE date >= DATE '1990-01-01' AND rate IS NOT NULL
