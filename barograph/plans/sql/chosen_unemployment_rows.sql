-- The rows from which the unemployment rate is taken, with their tier.
-- Uses: rate_rows, picked_labels
WITH labelled AS (
    SELECT r.*
    FROM rate_rows r LEFT JOIN picked_labels p USING (geo)
    WHERE r.date IS NOT NULL AND r.value IS NOT NULL
      AND (p.sex IS NULL OR p.sex = r.sex)
      AND (p.age_group IS NULL OR p.age_group = r.age_group)
      AND (p.statistic IS NULL OR p.statistic = r.statistic)
      AND (p.data_type IS NULL OR p.data_type = r.data_type)
      AND (p.uom IS NULL OR p.uom = r.uom)
)
SELECT geo, date, value, 'adjusted' AS tier FROM labelled WHERE is_adjusted
UNION ALL
SELECT geo, date, value, 'fallback'
FROM labelled
WHERE age_group ILIKE '%15 years%' AND geo NOT IN (SELECT geo FROM labelled WHERE is_adjusted)
