-- The coded series of each geo.
-- Uses: sdmx_rows
SELECT
    geo,
    concat(
        freq, '.', measure, '.', unit_measure, '.', activity, '.', adjustment, '.', transformation, '.',
        time_horiz, '.', methodology
    ) AS series_key,
    count(date) AS n_monthly,
    count(*) FILTER (regexp_full_match(time_period, '[ \t\r\n]*\d{4}-Q[1-4][ \t\r\n]*')) AS n_quarterly,
    count(*) FILTER (regexp_full_match(time_period, '[ \t\r\n]*\d{4}[ \t\r\n]*')) AS n_yearly,
    count(day) AS n_daily,
    count(*) - n_monthly - n_quarterly - n_yearly - n_daily AS n_other,
    min(date) FILTER (value IS NOT NULL) AS first_date,
    max(date) FILTER (value IS NOT NULL) AS last_date
FROM sdmx_rows
GROUP BY geo, series_key
