-- Every version of each observation.
-- Uses: typed_cube_load, revision_rows
SELECT
    cube_name, geo, vector_id, date, (row_number() OVER w)::INT AS version_no, value, valid_from,
    lead(valid_from) OVER w AS valid_to
FROM (
    SELECT cube_name, geo, vector_id, date, CASE WHEN NOT is_deleted THEN value END AS value, released_at AS valid_from
    FROM revision_rows
    WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cube_name, geo, vector_id, date, released_at ORDER BY revision_id DESC) = 1
    UNION ALL
    SELECT cube_name, geo, vector_id, date, value, NULL FROM typed_cube_load
)
WINDOW w AS (PARTITION BY cube_name, geo, vector_id, date ORDER BY valid_from NULLS FIRST)
