-- The yield texts under plain names.
SELECT geo, obs_date AS day, yld_2y AS two_year, yld_10y AS ten_year FROM yields_daily
