-- The runs of months that a series lacks.
-- Uses: typed_cube_load
SELECT
    cube_name, geo, vector_id, (date + INTERVAL 1 MONTH)::DATE AS gap_start,
    (next_date - INTERVAL 1 MONTH)::DATE AS gap_end, (date_diff('month', date, next_date) - 1)::INT AS n_months
FROM (
    SELECT *, lead(date) OVER (PARTITION BY cube_name, geo, vector_id ORDER BY date) AS next_date
    FROM typed_cube_load
)
WHERE n_months > 0
