-- Every month from a geo's first close to its last.
-- Uses: quoted_volatility_months
SELECT *
FROM (
    SELECT geo, unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date
    FROM quoted_volatility_months
    GROUP BY geo
)
LEFT JOIN quoted_volatility_months USING (geo, date)
