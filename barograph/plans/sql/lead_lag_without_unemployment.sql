-- The other six components against unemployment at 49 calendar lags.
-- Uses: all_lags, overall_index, unemployment_rate
WITH pairs AS (
    SELECT
        i.geo, lag_months, u.unemployment_rate_sa_pct AS y,
        0.6 * (z_cpi_stress + z_gdp_stress + z_cci_stress) / 3 + 0.4 * financial_stress_index AS x
    FROM (SELECT * FROM overall_index JOIN all_lags USING (geo)) i
    JOIN unemployment_rate u ON u.geo = i.geo AND u.date = (i.date + to_months(lag_months))::DATE
)
SELECT
    geo, lag_months, count(x) AS n_pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM all_lags LEFT JOIN pairs USING (geo, lag_months)
GROUP BY ALL
