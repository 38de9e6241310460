-- The long market panel, which saving leaves unchanged.
-- Uses: long_market_panel
SELECT * FROM long_market_panel
