-- Month texts and their dates.
-- Uses: cpi_rows
SELECT geo, vector_id, ref_date, date FROM cpi_rows
