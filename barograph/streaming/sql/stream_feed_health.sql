-- Daily counts of invalid, new, resent and late rows.
-- Uses: policy_rows, yield_rows, volatility_rows
WITH arrivals (feed, geo, obs_date, a, b, date, received_at) AS (
    SELECT 'policy_daily', geo, obs_date, static_atable_v39079, v39079, date, received_at FROM policy_rows
    UNION ALL SELECT 'yields_daily', geo, obs_date, yld_2y, yld_10y, date, received_at FROM yield_rows
    UNION ALL SELECT 'volatility_daily', geo, obs_date, vix, NULL, date, received_at FROM volatility_rows
)
SELECT
    feed, received_day, count(*) AS n_rows, count(*) - count(date) AS n_bad_date,
    count(date) FILTER (copy_no = 1) AS n_new, count(date) FILTER (copy_no > 1) AS n_resent,
    count(date) FILTER (copy_no = 1 AND date < received_day) AS n_late
FROM (
    SELECT
        *, received_at::DATE AS received_day,
        row_number() OVER (PARTITION BY feed, geo, obs_date, a, b ORDER BY received_at) AS copy_no
    FROM arrivals
)
GROUP BY ALL
