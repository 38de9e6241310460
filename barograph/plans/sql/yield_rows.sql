-- Every yield row with its day and yields, each null if invalid.
SELECT
    *,
    CASE WHEN regexp_full_match(obs_date, '[ \t\r\n]*\d{4}-\d\d-\d\d[ \t\r\n]*') AND NOT contains(obs_date, '0000-')
         THEN try_cast(trim(obs_date, E' \t\r\n') AS DATE) END AS date,
    CASE WHEN regexp_full_match(yld_2y, '[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r\n]*')
          AND isfinite(try_cast(yld_2y AS DOUBLE))
         THEN try_cast(yld_2y AS DOUBLE) END AS short_yield,
    CASE WHEN regexp_full_match(yld_10y, '[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r\n]*')
          AND isfinite(try_cast(yld_10y AS DOUBLE))
         THEN try_cast(yld_10y AS DOUBLE) END AS long_yield
FROM yields_daily
