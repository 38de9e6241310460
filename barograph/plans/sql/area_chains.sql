-- Each registered area with itself and every area above it, by depth.
WITH RECURSIVE chain (geo, ancestor, depth, seen) AS (
    SELECT geo, geo, 0, [geo] FROM areas
    UNION ALL
    SELECT chain.geo, parent_geo, depth + 1, list_append(seen, parent_geo)
    FROM chain JOIN areas ON areas.geo = chain.ancestor
    WHERE parent_geo IS NOT NULL AND NOT list_contains(seen, parent_geo)
)
SELECT geo, ancestor, depth FROM chain
