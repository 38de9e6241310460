-- The month-end yields, standardised.
-- Uses: closing_yields
SELECT
    *,
    CASE WHEN min(yld_2y) OVER w < max(yld_2y) OVER w
         THEN (yld_2y - avg(yld_2y) OVER w) / stddev_pop(yld_2y) OVER w END AS z_yld_2y,
    CASE WHEN min(yld_10y) OVER w < max(yld_10y) OVER w
         THEN (yld_10y - avg(yld_10y) OVER w) / stddev_pop(yld_10y) OVER w END AS z_yld_10y
FROM closing_yields
WINDOW w AS (PARTITION BY geo)
