-- The correlation of every two members of a bloc that share two years.
-- Uses: overall_index
WITH members AS (SELECT geo, bloc, date, overall_stress_index AS value FROM overall_index JOIN areas USING (geo))
SELECT
    a.geo, b.geo AS peer_geo, count(*) AS n_months,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
         THEN round(corr(a.value, b.value), 12) END AS correlation
FROM members a JOIN members b ON a.bloc = b.bloc AND a.date = b.date AND a.geo <> b.geo
GROUP BY ALL
HAVING n_months >= 24 AND correlation IS NOT NULL
