-- The overall index alone.
-- Uses: overall_index
SELECT geo, date, overall_stress_index FROM overall_index
