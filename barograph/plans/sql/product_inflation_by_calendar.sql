-- Price changes over exactly one and twelve months.
-- Uses: cpi_rows
WITH levels AS (
    SELECT geo, vector_id, date, max(value) AS price_index
    FROM cpi_rows
    WHERE contains(uom, '=100') AND terminated_flag IS NULL AND date IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
)
SELECT
    a.*, 100 * (a.price_index / nullif(m.price_index, 0) - 1) AS mom_pct,
    100 * (a.price_index / nullif(y.price_index, 0) - 1) AS yoy_pct
FROM levels a
LEFT JOIN levels m ON m.geo = a.geo AND m.vector_id = a.vector_id AND m.date = a.date - INTERVAL 1 MONTH
LEFT JOIN levels y ON y.geo = a.geo AND y.vector_id = a.vector_id AND y.date = a.date - INTERVAL 12 MONTH
