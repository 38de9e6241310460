-- The 49 lags of every geo that has an index.
-- Uses: overall_index
SELECT geo, unnest(range(-24, 25))::INT AS lag_months FROM (SELECT DISTINCT geo FROM overall_index)
