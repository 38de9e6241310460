-- The best offset of each index series.
-- Uses: row_lag_correlations
SELECT *
FROM (
    SELECT * FROM row_lag_correlations
    WHERE series <> 'z_unemp_stress' AND n_pairs >= 24
    QUALIFY correlation >= max(correlation) OVER (PARTITION BY geo, series) - 1e-9
)
QUALIFY lag_months = min(lag_months) OVER (PARTITION BY geo, series)
