-- Every row of the price cube with its month and number, each null if invalid.
SELECT
    *,
    CASE WHEN regexp_full_match(ref_date, '[ \t\r\n]*\d{4}-\d\d[ \t\r\n]*') AND NOT contains(ref_date, '0000-')
         THEN try_cast(trim(ref_date, E' \t\r\n') || '-01' AS DATE) END AS date,
    CASE WHEN regexp_full_match(obs_value, '[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r\n]*')
          AND isfinite(try_cast(obs_value AS DOUBLE))
         THEN try_cast(obs_value AS DOUBLE) END AS value
FROM cpi_cube
