-- Runs of quoted days with a negative slope.
-- Uses: yield_days
SELECT
    geo, min(day) AS start_date, max(day) AS end_date, count(*) AS n_days, min(slope) AS min_slope_pct,
    max(day) = max(latest) AS is_open
FROM (
    SELECT
        *, count(*) FILTER (slope >= 0) OVER (PARTITION BY geo ORDER BY day) AS spell,
        max(day) OVER (PARTITION BY geo) AS latest
    FROM yield_days
)
WHERE slope < 0
GROUP BY geo, spell
