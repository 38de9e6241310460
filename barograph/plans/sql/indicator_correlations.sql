-- The correlation of every two indicators.
-- Uses: panel_values
WITH pairs AS (
    SELECT geo, a.name AS indicator_a, b.name AS indicator_b, a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM panel_values a JOIN panel_values b USING (geo, date)
    WHERE a.name < b.name
)
SELECT
    geo, indicator_a, indicator_b, count(x) AS n_pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY ALL
