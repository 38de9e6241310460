-- One value per labour series and month.
-- Uses: labour_rows
SELECT geo, vector_id, date, max(value) AS value
FROM labour_rows
WHERE date IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
