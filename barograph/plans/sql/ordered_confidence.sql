-- Consumer confidence in order.
-- Uses: consumer_confidence
SELECT * FROM consumer_confidence ORDER BY geo, date
