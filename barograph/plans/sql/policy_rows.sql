-- Every policy row with its day and rates, each null if invalid.
SELECT
    *,
    CASE WHEN regexp_full_match(obs_date, '[ \t\r\n]*\d{4}-\d\d-\d\d[ \t\r\n]*') AND NOT contains(obs_date, '0000-')
         THEN try_cast(trim(obs_date, E' \t\r\n') AS DATE) END AS date,
    CASE WHEN regexp_full_match(static_atable_v39079, '[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r\n]*')
          AND isfinite(try_cast(static_atable_v39079 AS DOUBLE))
         THEN try_cast(static_atable_v39079 AS DOUBLE) END AS rate,
    CASE WHEN regexp_full_match(v39079, '[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r\n]*')
          AND isfinite(try_cast(v39079 AS DOUBLE))
         THEN try_cast(v39079 AS DOUBLE) END AS other_rate
FROM policy_daily
