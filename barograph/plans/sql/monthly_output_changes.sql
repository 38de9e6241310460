-- The change of every output series over one observation.
-- Uses: neighbouring_output
SELECT
    geo, vector_id, date,
    100 * (value / previous_value - 1) AS value
FROM neighbouring_output
WHERE previous_value <> 0
