-- The market panel in long form.
-- Uses: market_panel
SELECT geo, date, series, value
FROM market_panel UNPIVOT INCLUDE NULLS (value FOR series IN (COLUMNS(* EXCLUDE (geo, date))))
