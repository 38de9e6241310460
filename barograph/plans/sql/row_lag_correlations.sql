-- Each index series against unemployment, at the row offsets that have pairs.
-- Uses: index_series, indicator_panel
WITH numbered AS (
    SELECT
        geo, series, value AS x, unemployment_rate_sa_pct AS y,
        row_number() OVER (PARTITION BY geo, series ORDER BY date) AS t
    FROM index_series JOIN indicator_panel USING (geo, date)
),
shifted AS (SELECT geo, series, x, t, unnest(range(-24, 25))::INT AS lag_months FROM numbered)
SELECT
    a.geo, a.series, lag_months, count(*) AS n_pairs,
    CASE WHEN min(a.x) < max(a.x) AND min(b.y) < max(b.y) THEN corr(a.x, b.y) END AS correlation
FROM shifted a JOIN numbered b ON a.geo = b.geo AND a.series = b.series AND b.t = a.t + lag_months
GROUP BY ALL
