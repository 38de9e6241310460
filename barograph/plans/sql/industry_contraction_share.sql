-- The share of industries whose output fell.
-- Uses: real_output_rows
WITH levels AS (
    SELECT
        geo, naics, date,
        max(value) AS value
    FROM real_output_rows
    WHERE naics NOT ILIKE '%All industries%'
    GROUP BY ALL
),
changes AS (
    SELECT a.geo, a.naics, a.date, 100 * (a.value / b.value - 1) AS growth
    FROM levels a JOIN levels b ON a.geo = b.geo AND a.naics = b.naics AND b.date = a.date - INTERVAL 1 MONTH
    WHERE b.value <> 0
)
SELECT
    geo, date, count(*) AS n_industries, count(*) FILTER (growth < 0) AS n_contracting,
    n_contracting / n_industries AS contracting_share, first(naics ORDER BY growth, naics) AS worst_industry,
    min(growth) AS worst_growth_pct
FROM changes
GROUP BY geo, date
