-- Value texts and their numbers.
-- Uses: gdp_rows
SELECT geo, vector_id, ref_date, obs_value, value FROM gdp_rows
