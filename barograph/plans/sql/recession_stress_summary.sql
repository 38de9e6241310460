-- The index during and before each recession.
-- Uses: proper_recessions, overall_index
WITH months AS (
    SELECT
        recession_id, geo, date, overall_stress_index AS value, date BETWEEN start_date AND last_date AS is_inside,
        date_diff('month', date, date_trunc('month', start_date)) AS months_before
    FROM proper_recessions LEFT JOIN overall_index USING (geo)
)
SELECT
    recession_id, geo, count(*) FILTER (is_inside) AS n_months, avg(value) FILTER (is_inside) AS mean_index,
    max(value) FILTER (is_inside) AS peak_index, first(date ORDER BY value DESC, date) FILTER (is_inside) AS peak_date,
    (max(months_before) FILTER (months_before BETWEEN 1 AND 12 AND round(value, 9) > 1))::INT AS warning_months
FROM months
GROUP BY recession_id, geo
