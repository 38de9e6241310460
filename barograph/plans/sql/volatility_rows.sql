-- Every volatility row with its day and close, each null if invalid.
SELECT
    *,
    CASE WHEN regexp_full_match(obs_date, '[ \t\r\n]*\d{4}-\d\d-\d\d[ \t\r\n]*') AND NOT contains(obs_date, '0000-')
         THEN try_cast(trim(obs_date, E' \t\r\n') AS DATE) END AS date,
    CASE WHEN regexp_full_match(vix, '[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r\n]*')
          AND isfinite(try_cast(vix AS DOUBLE))
         THEN try_cast(vix AS DOUBLE) END AS value
FROM volatility_daily
