-- The labels and the tier behind each geo's unemployment rate.
-- Uses: picked_labels, chosen_unemployment_rows
SELECT
    geo, sex, age_group, statistic, data_type, uom,
    coalesce(n_rows, 0) AS n_candidates, coalesce(tier, 'none') AS tier
FROM (SELECT DISTINCT geo FROM labour_cube)
LEFT JOIN picked_labels USING (geo)
LEFT JOIN (SELECT DISTINCT geo, tier FROM chosen_unemployment_rows) USING (geo)
