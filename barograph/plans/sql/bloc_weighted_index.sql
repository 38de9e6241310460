-- The population-weighted index by bloc and worldwide.
-- Uses: overall_index
WITH populated AS (SELECT * FROM overall_index JOIN areas USING (geo) WHERE population > 0)
SELECT
    scope, bloc, date, count(*) AS n_geos, sum(people)::BIGINT AS population,
    sum(value * people) / sum(people) AS weighted_index, max(value) AS max_index
FROM (
    SELECT 'bloc' AS scope, bloc, date, population AS people, overall_stress_index AS value
    FROM populated
    WHERE bloc IS NOT NULL
    UNION ALL
    SELECT 'world', 'all', date, population, overall_stress_index FROM populated
)
GROUP BY ALL
