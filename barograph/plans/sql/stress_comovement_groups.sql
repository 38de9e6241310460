-- The geos that chains of strong correlation connect.
-- Uses: overall_index, bloc_correlations
WITH RECURSIVE links AS (SELECT geo, peer_geo FROM bloc_correlations WHERE correlation >= 0.8),
reach (geo, other) AS (
    SELECT DISTINCT geo, geo FROM overall_index
    UNION
    SELECT reach.geo, links.peer_geo FROM reach JOIN links ON links.geo = reach.other
)
SELECT geo, min(other) AS group_geo, count(*) AS group_size, coalesce(max(n), 0) AS n_links
FROM reach LEFT JOIN (SELECT geo, count(*) AS n FROM links GROUP BY geo) USING (geo)
GROUP BY geo
