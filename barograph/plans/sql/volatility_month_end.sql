-- The last close of each month.
-- Uses: volatility_calendar
SELECT geo, date, last_close AS vix_monthly FROM volatility_calendar
