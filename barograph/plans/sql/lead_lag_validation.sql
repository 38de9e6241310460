-- The overall index against unemployment at 49 row offsets.
-- Uses: all_lags, row_lag_correlations
SELECT geo, lag_months, coalesce(n_pairs, 0) AS n_pairs, correlation
FROM all_lags
LEFT JOIN (SELECT * FROM row_lag_correlations WHERE series = 'overall_stress_index') USING (geo, lag_months)
