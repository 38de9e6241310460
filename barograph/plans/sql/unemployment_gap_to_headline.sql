-- Each adjusted breakdown against the headline rate.
-- Uses: labour_rows, unemployment_rate
SELECT
    geo, vector_id, date, rate_pct, unemployment_rate_sa_pct AS headline_pct, rate_pct - headline_pct AS gap_pct,
    (rank() OVER (PARTITION BY geo, date ORDER BY rate_pct DESC))::INT AS rate_rank
FROM (
    SELECT geo, vector_id, date, max(value) AS rate_pct
    FROM labour_rows
    WHERE characteristic ILIKE '%Unemployment rate%' AND data_type ILIKE 'Seasonally adjusted'
      AND statistic NOT ILIKE '%error%' AND date IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN unemployment_rate USING (geo, date)
