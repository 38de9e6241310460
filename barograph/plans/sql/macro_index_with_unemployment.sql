-- The macro sub-index beside unemployment.
-- Uses: macro_index, unemployment_rate
SELECT geo, date, macro_stress_index, unemployment_rate_sa_pct FROM macro_index JOIN unemployment_rate USING (geo, date)
