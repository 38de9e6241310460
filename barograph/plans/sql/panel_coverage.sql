-- How much of each indicator reaches the panel.
-- Uses: indicator_months
WITH months AS (
    SELECT geo, date, present, unnest([
        'inflation_yoy', 'unemployment_rate', 'gdp_growth_mom', 'consumer_confidence',
        'policy_rate_monthly', 'yield_curve_slope', 'volatility_monthly'
    ]) AS indicator
    FROM (SELECT geo, date, list(indicator) AS present FROM indicator_months GROUP BY ALL)
)
SELECT
    geo, indicator, count(*) FILTER (has_month) AS n_months, min(date) FILTER (has_month) AS first_date,
    max(date) FILTER (has_month) AS last_date, count(*) FILTER (len(present) = 7) AS n_in_panel,
    count(*) FILTER (len(present) = 6 AND NOT has_month) AS n_sole_missing
FROM (SELECT *, list_contains(present, indicator) AS has_month FROM months)
GROUP BY ALL
