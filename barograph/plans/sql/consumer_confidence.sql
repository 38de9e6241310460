-- Monthly consumer confidence.
-- Uses: chosen_confidence_rows
SELECT geo, date, max(value) AS consumer_confidence_index FROM chosen_confidence_rows GROUP BY geo, date
