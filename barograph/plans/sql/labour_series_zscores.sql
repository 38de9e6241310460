-- Each labour series standardised on its own history.
-- Uses: labour_months
SELECT
    *,
    CASE WHEN min(value) OVER w < max(value) OVER w
         THEN (value - avg(value) OVER w) / stddev_pop(value) OVER w END AS z_value
FROM labour_months
WINDOW w AS (PARTITION BY geo, vector_id)
