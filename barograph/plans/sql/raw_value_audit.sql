-- The state of every source value.
-- Uses: cpi_rows, labour_rows, gdp_rows, sdmx_rows, policy_rows, yield_rows, volatility_rows
WITH cells (source_table, value_column, geo, date, text, value) AS (
    SELECT 'cpi_cube', 'obs_value', geo, date, obs_value, value FROM cpi_rows
    UNION ALL SELECT 'labour_cube', 'obs_value', geo, date, obs_value, value FROM labour_rows
    UNION ALL SELECT 'gdp_cube', 'obs_value', geo, date, obs_value, value FROM gdp_rows
    UNION ALL SELECT 'sdmx_obs', 'obs_value', geo, date, obs_value, value FROM sdmx_rows
    UNION ALL SELECT 'policy_daily', 'static_atable_v39079', geo, date, static_atable_v39079, rate FROM policy_rows
    UNION ALL SELECT 'policy_daily', 'v39079', geo, date, v39079, other_rate FROM policy_rows
    UNION ALL SELECT 'yields_daily', 'yld_2y', geo, date, yld_2y, short_yield FROM yield_rows
    UNION ALL SELECT 'yields_daily', 'yld_10y', geo, date, yld_10y, long_yield FROM yield_rows
    UNION ALL SELECT 'volatility_daily', 'vix', geo, date, vix, value FROM volatility_rows
)
SELECT
    source_table, value_column, geo, count(*) AS n_rows, count(*) - count(date) AS n_bad_date,
    count(date) FILTER (text IS NULL OR regexp_full_match(text, '[ \t\r\n]*')) AS n_empty,
    count(date) FILTER (value IS NULL) - n_empty AS n_unparseable, count(date) FILTER (value IS NOT NULL) AS n_valid
FROM cells
GROUP BY source_table, value_column, geo
