-- The rows from which growth is computed.
-- Uses: real_output_rows
SELECT geo, date, value FROM real_output_rows WHERE naics ILIKE '%All industries%'
