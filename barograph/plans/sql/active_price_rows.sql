-- The rows of series that are kept up.
SELECT * FROM cpi_cube WHERE terminated_flag IS NULL
