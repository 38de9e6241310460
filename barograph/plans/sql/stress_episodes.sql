-- Runs of consecutive months with an index above 1.
-- Uses: overall_index
WITH stressed AS (
    SELECT *, date - to_months(row_number() OVER (PARTITION BY geo ORDER BY date)::INT) AS episode
    FROM (
        SELECT geo, date, overall_stress_index AS value, max(date) OVER (PARTITION BY geo) AS latest
        FROM overall_index
    )
    WHERE round(value, 9) > 1
)
SELECT
    geo, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS n_months,
    first(date ORDER BY value DESC, date) AS peak_date, max(value) AS peak_index, max(date) = max(latest) AS is_open
FROM stressed
GROUP BY geo, episode
