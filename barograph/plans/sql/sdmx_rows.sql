-- Every coded observation with its month, day and number, each null if invalid.
SELECT
    *,
    ref_area AS geo,
    CASE WHEN regexp_full_match(time_period, '[ \t\r\n]*\d{4}-\d\d[ \t\r\n]*') AND NOT contains(time_period, '0000-')
         THEN try_cast(trim(time_period, E' \t\r\n') || '-01' AS DATE) END AS date,
    CASE WHEN regexp_full_match(time_period, '[ \t\r\n]*\d{4}-\d\d-\d\d[ \t\r\n]*')
          AND NOT contains(time_period, '0000-')
         THEN try_cast(trim(time_period, E' \t\r\n') AS DATE) END AS day,
    CASE WHEN regexp_full_match(obs_value, '[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r\n]*')
          AND isfinite(try_cast(obs_value AS DOUBLE))
         THEN try_cast(obs_value AS DOUBLE) END AS value
FROM sdmx_obs
