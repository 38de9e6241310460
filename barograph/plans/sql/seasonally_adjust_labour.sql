-- Additive seasonal adjustment of the unadjusted series.
-- Uses: labour_rows
WITH levels AS (
    SELECT geo, vector_id, date, month(date) AS season, max(value) AS value
    FROM labour_rows
    WHERE lower(data_type) IN ('unadjusted', 'not seasonally adjusted') AND date IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
),
trends AS (
    SELECT geo, vector_id, centre AS date, sum(value / CASE WHEN abs(k) = 6 THEN 24 ELSE 12 END) AS trend
    FROM (SELECT *, (date + to_months(k))::DATE AS centre FROM (SELECT *, unnest(range(-6, 7))::INT AS k FROM levels))
    GROUP BY geo, vector_id, centre
    HAVING count(*) = 13
),
effects AS (
    SELECT geo, vector_id, season, raw - avg(raw) OVER (PARTITION BY geo, vector_id) AS seasonal_effect
    FROM (
        SELECT geo, vector_id, season, avg(value - trend) AS raw
        FROM levels JOIN trends USING (geo, vector_id, date)
        GROUP BY ALL
    )
    QUALIFY count(*) OVER (PARTITION BY geo, vector_id) = 12
)
SELECT geo, vector_id, date, value, trend, seasonal_effect, value - seasonal_effect AS adjusted_value
FROM levels LEFT JOIN trends USING (geo, vector_id, date) LEFT JOIN effects USING (geo, vector_id, season)
