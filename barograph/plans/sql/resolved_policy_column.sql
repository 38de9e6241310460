-- The preferred policy series as text.
SELECT geo, obs_date, static_atable_v39079 AS rate FROM policy_daily
