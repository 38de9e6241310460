-- All ten value columns of the index in long form.
-- Uses: overall_index
SELECT geo, date, series, value FROM overall_index UNPIVOT (value FOR series IN (COLUMNS(* EXCLUDE (geo, date))))
