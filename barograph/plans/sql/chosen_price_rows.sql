-- The rows from which inflation is computed.
-- Uses: current_price_rows, freshest_price_base
SELECT geo, uom, date, value
FROM current_price_rows JOIN freshest_price_base USING (geo, uom)
WHERE freshness_rank = 1
