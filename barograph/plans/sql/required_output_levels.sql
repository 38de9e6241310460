-- Monthly real output.
-- Uses: chosen_output_rows
SELECT geo, date, max(value) AS value, count(*) AS n_rows FROM chosen_output_rows GROUP BY ALL
