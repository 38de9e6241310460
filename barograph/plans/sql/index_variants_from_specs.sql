-- Every panel month under every stored index definition.
-- Uses: indicator_panel, panel_values
WITH standardised AS (
    SELECT
        geo, date, name AS indicator_name,
        CASE WHEN min(value) OVER w < max(value) OVER w
             THEN (value - avg(value) OVER w) / stddev_pop(value) OVER w END AS z
    FROM panel_values
    WINDOW w AS (PARTITION BY geo, name)
),
scores AS (
    SELECT spec_name, geo, date, group_name, group_weight, avg(direction * z) AS score, count(z) AS n
    FROM (SELECT geo, date, unnest((SELECT list(index_specs) FROM index_specs), recursive := true) FROM indicator_panel)
    LEFT JOIN standardised USING (geo, date, indicator_name)
    GROUP BY ALL
)
SELECT
    spec_name, geo, date, CASE WHEN min(n) > 0 THEN sum(group_weight * score) END AS index_value,
    sum(n)::BIGINT AS n_members
FROM scores
GROUP BY ALL
