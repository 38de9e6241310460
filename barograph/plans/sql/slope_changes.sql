-- The month-end slope and its change on the month before.
-- Uses: yield_curve_slope
SELECT a.geo, a.date, a.yield_curve_slope_10y_2y_pct AS slope, slope - b.yield_curve_slope_10y_2y_pct AS change
FROM yield_curve_slope a JOIN yield_curve_slope b ON b.geo = a.geo AND b.date = a.date - INTERVAL 1 MONTH
