-- The labour rows for both sexes.
SELECT * FROM labour_cube WHERE regexp_matches(sex, '\bBoth sexes\b|Total', 'i')
