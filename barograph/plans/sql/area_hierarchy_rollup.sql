-- The unemployment of the smallest areas, rolled up by population.
-- Uses: area_chains, unemployment_rate
WITH rolled AS (
    SELECT
        ancestor AS geo, date, count(*) AS n_leaves, sum(areas.population)::BIGINT AS population,
        sum(areas.population * unemployment_rate_sa_pct) / sum(areas.population) AS rolled_rate_pct
    FROM area_chains JOIN areas USING (geo) JOIN unemployment_rate USING (geo)
    WHERE depth > 0 AND areas.population > 0
      AND areas.geo NOT IN (SELECT parent_geo FROM areas WHERE parent_geo IS NOT NULL)
    GROUP BY ancestor, date
)
SELECT rolled.*, unemployment_rate_sa_pct AS own_rate_pct FROM rolled LEFT JOIN unemployment_rate USING (geo, date)
