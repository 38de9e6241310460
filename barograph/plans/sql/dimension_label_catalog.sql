-- The labels of every dimension in normal form.
WITH labels AS (
    SELECT *, lower(trim(trim(spelling, E' \t\r\n'), '"')) AS label
    FROM (
        SELECT 'cpi' AS cube_name, geo, dimension, spelling
        FROM cpi_cube UNPIVOT (spelling FOR dimension IN (product, uom))
        UNION ALL
        SELECT 'labour', geo, dimension, spelling
        FROM labour_cube UNPIVOT (spelling FOR dimension IN (characteristic, sex, age_group, statistic, data_type, uom))
        UNION ALL
        SELECT 'gdp', geo, dimension, spelling
        FROM gdp_cube UNPIVOT (spelling FOR dimension IN (naics, seasonal_adjustment, prices, estimates))
    )
)
SELECT
    cube_name, dimension, label, count(*) AS n_rows, count(DISTINCT geo) AS n_geos,
    count(DISTINCT spelling) AS n_spellings, min({'rarity': -n, 'spelling': spelling}).spelling AS top_spelling
FROM (SELECT *, count(*) OVER (PARTITION BY cube_name, dimension, spelling) AS n FROM labels)
GROUP BY cube_name, dimension, label
