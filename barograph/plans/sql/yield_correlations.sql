-- The correlation of the two yields.
-- Uses: complete_yield_quotes
SELECT
    geo, count(*) AS n_pairs,
    CASE WHEN min(yld_2y) < max(yld_2y) AND min(yld_10y) < max(yld_10y) THEN corr(yld_2y, yld_10y) END AS correlation
FROM complete_yield_quotes
GROUP BY geo
