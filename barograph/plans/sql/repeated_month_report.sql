-- The months with several chosen rows.
-- Uses: chosen_price_rows, chosen_unemployment_rows, chosen_output_rows, chosen_confidence_rows
SELECT
    indicator, geo, date, count(*) AS n_rows, count(DISTINCT value) AS n_values,
    min(value) AS min_value, max(value) AS max_value
FROM (
    SELECT 'inflation_yoy' AS indicator, geo, date, value FROM chosen_price_rows
    UNION ALL SELECT 'unemployment_rate', geo, date, value FROM chosen_unemployment_rows
    UNION ALL SELECT 'gdp_growth_mom', geo, date, value FROM chosen_output_rows
    UNION ALL SELECT 'consumer_confidence', geo, date, value FROM chosen_confidence_rows
)
GROUP BY ALL
HAVING n_rows > 1
