-- The rows and dates that each geo has in each saved output.
-- Uses: indicator_months, indicator_panel, index_export
SELECT output_name, geo, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT indicator AS output_name, geo, date FROM indicator_months
    UNION ALL SELECT 'indicator_panel', geo, date FROM indicator_panel
    UNION ALL SELECT 'index_export', geo, date FROM index_export
)
GROUP BY ALL
