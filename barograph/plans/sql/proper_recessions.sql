-- The recessions that do not end before they start; an open one lasts for ever.
SELECT recession_id, geo, start_date, coalesce(end_date, DATE '9999-12-31') AS last_date
FROM recessions
WHERE last_date >= start_date
