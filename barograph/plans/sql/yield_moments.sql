-- The moments of the month-end yields.
-- Uses: closing_yields
SELECT
    geo, series, count(*) AS n_months, avg(value) AS mean_value, stddev_pop(value) AS deviation,
    count(DISTINCT value) = 1 AS is_constant
FROM closing_yields UNPIVOT (value FOR series IN (yld_2y, yld_10y))
GROUP BY geo, series
