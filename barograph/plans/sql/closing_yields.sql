-- Both yields at each month's end.
-- Uses: yield_days
SELECT
    geo, date_trunc('month', day)::DATE AS date,
    arg_max(short_yield, day) AS yld_2y, arg_max(long_yield, day) AS yld_10y
FROM yield_days
GROUP BY ALL
