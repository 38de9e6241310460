-- The yield slope at each month's end.
-- Uses: yield_days
SELECT geo, date_trunc('month', day)::DATE AS date, arg_max(slope, day) AS yield_curve_slope_10y_2y_pct
FROM yield_days
GROUP BY ALL
