-- Monthly summaries of the five quoted series.
-- Uses: valid_quotes
WITH days AS (
    SELECT geo, series_name, day, date_trunc('month', day)::DATE AS date, max(value) AS value
    FROM (SELECT geo, series_name, date AS day, value FROM valid_quotes)
    GROUP BY ALL
),
calendar AS (
    SELECT geo, series_name, unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date
    FROM days
    GROUP BY geo, series_name
)
SELECT
    geo, series_name, date, count(value) AS n_days,
    arg_min(value, day) AS first_value, arg_max(value, day) AS last_value,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM calendar LEFT JOIN days USING (geo, series_name, date)
GROUP BY ALL
