-- Each index series as a recession signal; the ROC area comes from mean ranks.
-- Uses: proper_recessions, index_series
WITH labelled AS (
    SELECT series, round(value, 9) AS score, bool_or(date BETWEEN start_date AND last_date) AS is_positive
    FROM index_series JOIN proper_recessions USING (geo)
    GROUP BY series, geo, date, value
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY series ORDER BY score) + (count(*) OVER (PARTITION BY series, score) - 1) / 2 AS place
    FROM labelled
)
SELECT
    series,
    count(*) FILTER (is_positive AND score > 1) AS n_hits,
    count(*) FILTER (is_positive AND score <= 1) AS n_misses,
    count(*) FILTER (NOT is_positive AND score > 1) AS n_false_alarms,
    count(*) FILTER (NOT is_positive AND score <= 1) AS n_quiet,
    (avg(place) FILTER (is_positive) - (n_hits + n_misses + 1) / 2) / nullif(n_false_alarms + n_quiet, 0) AS auc
FROM (
    SELECT unnest([
        'z_cpi_stress', 'z_unemp_stress', 'z_gdp_stress', 'z_cci_stress', 'macro_stress_index',
        'z_policy_stress', 'z_slope_stress', 'z_vix_stress', 'financial_stress_index', 'overall_stress_index'
    ]) AS series
)
LEFT JOIN ranked USING (series)
GROUP BY series
