-- Output observations and their neighbours.
-- Uses: output_series_months
SELECT
    *, lag(value) OVER w AS previous_value, lead(value) OVER w AS next_value,
    CASE WHEN lag(date) OVER w = date - INTERVAL 1 MONTH THEN previous_value END AS month_ago_value
FROM output_series_months
WINDOW w AS (PARTITION BY geo, vector_id ORDER BY date)
