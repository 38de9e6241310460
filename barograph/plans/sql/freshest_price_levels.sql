-- The levels of the freshest price base.
-- Uses: chosen_price_rows
SELECT geo, uom, date, max(value) AS value, count(*) AS n_rows FROM chosen_price_rows GROUP BY ALL
