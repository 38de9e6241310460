-- Each geo's current price bases, ranked by their latest month.
-- Uses: current_price_rows
SELECT
    geo, uom, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_months,
    (row_number() OVER (PARTITION BY geo ORDER BY max(date) DESC, uom))::INT AS freshness_rank
FROM current_price_rows
GROUP BY geo, uom
