-- Every valid quote of the five daily series.
-- Uses: policy_rows, yield_rows, volatility_rows
SELECT *
FROM (
    SELECT geo, 'static_atable_v39079' AS series_name, date, rate AS value, received_at FROM policy_rows
    UNION ALL SELECT geo, 'v39079', date, other_rate, received_at FROM policy_rows
    UNION ALL SELECT geo, 'yld_2y', date, short_yield, received_at FROM yield_rows
    UNION ALL SELECT geo, 'yld_10y', date, long_yield, received_at FROM yield_rows
    UNION ALL SELECT geo, 'vix', date, value, received_at FROM volatility_rows
)
WHERE date IS NOT NULL AND value IS NOT NULL
