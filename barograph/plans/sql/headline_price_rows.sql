-- The rows of the headline product.
SELECT * FROM cpi_cube WHERE product = 'All-items'
