-- Count, mean and last close of each month that has a valid close.
-- Uses: volatility_rows
SELECT
    geo, date_trunc('month', day)::DATE AS date, count(*) AS n_closes,
    CASE WHEN min(value) = max(value) THEN min(value) ELSE avg(value) END AS vix_monthly,
    max(day) AS last_day, first(value ORDER BY day DESC, value DESC) AS last_close
FROM (SELECT geo, date AS day, value FROM volatility_rows WHERE date IS NOT NULL AND value IS NOT NULL)
GROUP BY ALL
