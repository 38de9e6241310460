-- The winning revision of each observation.
-- Uses: revision_rows
SELECT *, count(DISTINCT revision_id) OVER observation AS n_revisions
FROM revision_rows
WHERE date IS NOT NULL
WINDOW observation AS (PARTITION BY cube_name, geo, vector_id, date)
QUALIFY row_number() OVER (observation ORDER BY released_at DESC, revision_id DESC) = 1
