-- The slope against volatility at 49 row offsets.
-- Uses: market_panel
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY geo ORDER BY date) AS t FROM market_panel),
pairs AS (
    SELECT a.geo, lag_months, a.yield_curve_slope_10y_2y_pct + 0 * b.vix_monthly AS x, b.vix_monthly AS y
    FROM (SELECT *, unnest(range(-24, 25))::INT AS lag_months FROM numbered) a
    LEFT JOIN numbered b ON b.geo = a.geo AND b.t = a.t + lag_months
)
SELECT
    geo, 'yield_curve_slope_10y_2y_pct' AS series, lag_months, count(x) AS n_pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY geo, lag_months
