-- The three indices by months from the start of a recession.
-- Uses: proper_recessions, index_export
WITH starts AS (SELECT DISTINCT geo, date_trunc('month', start_date) AS start FROM proper_recessions),
readings AS (
    SELECT series, date_diff('month', start, date) AS offset_months, value
    FROM starts JOIN index_export USING (geo)
),
cells AS (
    SELECT series, unnest(range(-24, 25))::INT AS offset_months
    FROM (SELECT unnest(['macro_stress_index', 'financial_stress_index', 'overall_stress_index']) AS series)
)
SELECT
    series, cells.offset_months, count(value) AS n_events, avg(value) AS mean_value, median(value) AS median_value,
    stddev_pop(value) AS deviation
FROM cells LEFT JOIN readings USING (series, offset_months)
GROUP BY ALL
