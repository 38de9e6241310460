-- One value per cube series and month.
-- Uses: cpi_rows, labour_rows, gdp_rows
SELECT cube_name, geo, vector_id, date, max(value) AS value, count(*) AS n_rows
FROM (
    SELECT 'cpi' AS cube_name, geo, vector_id, date, value FROM cpi_rows
    UNION ALL SELECT 'labour', geo, vector_id, date, value FROM labour_rows
    UNION ALL SELECT 'gdp', geo, vector_id, date, value FROM gdp_rows
)
WHERE date IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
