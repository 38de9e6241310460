-- The mean close of each month.
-- Uses: volatility_calendar
SELECT geo, date, vix_monthly FROM volatility_calendar
