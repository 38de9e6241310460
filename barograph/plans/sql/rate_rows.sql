-- Every unemployment rate row, marked as adjusted or not by the cube's seasonal column.
-- Uses: labour_rows
SELECT
    *,
    CASE WHEN (SELECT bool_or(contains(statistic, 'Seasonally adjusted')) FROM labour_cube)
         THEN statistic ELSE data_type END ILIKE '%Seasonally adjusted%' AS is_adjusted
FROM labour_rows
WHERE characteristic ILIKE '%Unemployment rate%'
