-- Day texts and their dates.
-- Uses: volatility_rows
SELECT geo, obs_date, date FROM volatility_rows
