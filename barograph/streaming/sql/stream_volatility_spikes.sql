-- The closes more than three deviations above the twenty before them.
-- Uses: volatility_rows
SELECT geo, date, vix, avg(vix) OVER w AS baseline_mean, (vix - baseline_mean) / stddev_pop(vix) OVER w AS z
FROM (
    SELECT geo, date, max(value) AS vix
    FROM volatility_rows WHERE date IS NOT NULL AND value IS NOT NULL GROUP BY ALL
)
WINDOW w AS (PARTITION BY geo ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 20 AND min(vix) OVER w < max(vix) OVER w AND z > 3
