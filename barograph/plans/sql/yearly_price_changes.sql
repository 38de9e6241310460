-- The change of every price index over twelve observations.
-- Uses: cpi_rows
SELECT
    geo, vector_id, date,
    100 * (level / nullif(lag(level, 12) OVER (PARTITION BY geo, vector_id ORDER BY date), 0) - 1) AS value
FROM (
    SELECT geo, vector_id, date, max(value) AS level
    FROM cpi_rows
    WHERE contains(uom, '=100') AND date IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
)
QUALIFY value IS NOT NULL
