-- The strongest calendar lag between the index and each labour series.
-- Uses: all_lags, overall_index, labour_months
WITH lags AS (
    SELECT
        s.geo, vector_id, lag_months, count(*) AS n_pairs,
        CASE WHEN min(x) < max(x) AND min(value) < max(value) THEN corr(x, value) END AS correlation
    FROM (SELECT geo, date, lag_months, overall_stress_index AS x FROM overall_index JOIN all_lags USING (geo)) i
    JOIN labour_months s ON s.geo = i.geo AND s.date = (i.date + to_months(lag_months))::DATE
    GROUP BY ALL
    HAVING n_pairs >= 24
)
SELECT *
FROM (SELECT * FROM lags QUALIFY abs(correlation) >= max(abs(correlation)) OVER (PARTITION BY geo, vector_id) - 1e-9)
QUALIFY lag_months = min(lag_months) OVER (PARTITION BY geo, vector_id)
