-- The panel in long form, nulls included.
-- Uses: indicator_panel
SELECT geo, date, name, value
FROM indicator_panel UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (geo, date))))
