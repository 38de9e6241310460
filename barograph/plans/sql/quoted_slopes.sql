-- The slope of every complete quote.
-- Uses: complete_yield_quotes
SELECT geo, date, yld_10y - yld_2y AS slope FROM complete_yield_quotes
