-- The observations that stand after all revisions.
-- Uses: typed_cube_load, winning_revisions
SELECT
    cube_name, geo, vector_id, date, value,
    revision_id
FROM winning_revisions
WHERE NOT is_deleted AND value IS NOT NULL
UNION ALL
SELECT cube_name, geo, vector_id, date, value, NULL
FROM typed_cube_load ANTI JOIN winning_revisions USING (cube_name, geo, vector_id, date)
