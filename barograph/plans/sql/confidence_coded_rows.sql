-- The rows with the codes of consumer confidence.
SELECT *
FROM sdmx_obs
WHERE freq = 'M' AND measure = 'LOCOSP' AND unit_measure = 'IX' AND activity = '_Z' AND adjustment = 'NOR'
  AND transformation = 'IX' AND time_horiz = '_Z' AND methodology = 'H'
