-- The latest revision of every observation.
-- Uses: winning_revisions
SELECT
    cube_name, geo, vector_id, date, revision_id, released_at, is_deleted,
    CASE WHEN NOT is_deleted THEN value END AS value, n_revisions
FROM winning_revisions
