-- The last-received valid quote per geo, series and day.
-- Uses: valid_quotes
SELECT *
FROM valid_quotes
QUALIFY row_number() OVER (PARTITION BY geo, series_name, date ORDER BY received_at DESC, value DESC) = 1
