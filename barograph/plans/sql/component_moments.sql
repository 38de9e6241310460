-- The moments of each signed component.
-- Uses: signed_components
SELECT
    geo, component, count(value) AS n_months, avg(value) AS mean_value, stddev_pop(value) AS deviation,
    count(DISTINCT value) = 1 AS is_constant
FROM signed_components
GROUP BY geo, component
