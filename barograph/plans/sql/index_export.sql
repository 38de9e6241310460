-- The three indices in long form.
-- Uses: index_series
SELECT * FROM index_series WHERE series LIKE '%index'
