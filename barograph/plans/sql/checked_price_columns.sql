-- The price columns that inflation needs.
SELECT geo, ref_date, product, uom, terminated_flag, obs_value FROM cpi_cube
