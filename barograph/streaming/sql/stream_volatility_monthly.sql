-- Each quoted month's count, mean and last close.
-- Uses: quoted_volatility_months
SELECT * FROM quoted_volatility_months
