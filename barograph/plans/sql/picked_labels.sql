-- The label that each geo's adjusted unemployment rows pick in each dimension.
-- Uses: rate_rows
WITH rules (dimension, preferred, pattern) AS (
    VALUES
        ('sex', ['Both sexes'], '\bBoth sexes\b|Total'),
        ('age_group', ['15 years and over'], '15 years'),
        ('statistic', ['Estimate', 'Value'], '\bEstimate\b|Value'),
        ('data_type', ['Unemployment rate'], 'Unemployment rate'),
        ('uom', [], 'Percent|%')
),
votes AS (
    SELECT geo, dimension, label, count(*) AS n
    FROM (
        SELECT
            geo,
            unnest(['sex', 'age_group', 'statistic', 'data_type', 'uom']) AS dimension,
            unnest([sex, age_group, statistic, data_type, uom]) AS label
        FROM rate_rows
        WHERE is_adjusted
    )
    GROUP BY ALL
),
winners AS (
    SELECT geo, dimension, label
    FROM votes JOIN rules USING (dimension)
    WHERE regexp_matches(label, pattern, 'i')
    QUALIFY row_number() OVER (
        PARTITION BY geo, dimension ORDER BY list_position(preferred, label) NULLS LAST, n DESC, label
    ) = 1
)
SELECT
    geo,
    max(label) FILTER (dimension = 'sex') AS sex,
    max(label) FILTER (dimension = 'age_group') AS age_group,
    max(label) FILTER (dimension = 'statistic') AS statistic,
    max(label) FILTER (dimension = 'data_type') AS data_type,
    max(label) FILTER (dimension = 'uom') AS uom,
    n_rows
FROM (SELECT geo, count(*) AS n_rows FROM rate_rows WHERE is_adjusted GROUP BY geo) LEFT JOIN winners USING (geo)
GROUP BY geo, n_rows
