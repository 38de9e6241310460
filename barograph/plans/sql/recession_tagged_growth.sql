-- Growth with the three fixed recessions marked.
-- Uses: gdp_growth_mom
SELECT
    *,
    CASE
        WHEN date BETWEEN DATE '2001-03-01' AND DATE '2002-01-01' THEN DATE '2001-03-01'
        WHEN date BETWEEN DATE '2008-10-01' AND DATE '2009-06-01' THEN DATE '2008-10-01'
        WHEN date BETWEEN DATE '2020-03-01' AND DATE '2020-04-01' THEN DATE '2020-03-01'
    END AS recession_start
FROM gdp_growth_mom
