-- The mean slope of each month, without gaps.
-- Uses: quoted_slopes
WITH months AS (
    SELECT geo, date_trunc('month', date)::DATE AS date, avg(slope) AS slope
    FROM quoted_slopes GROUP BY 1, 2
)
SELECT *
FROM (
    SELECT geo, unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date
    FROM months GROUP BY geo
)
LEFT JOIN months USING (geo, date)
