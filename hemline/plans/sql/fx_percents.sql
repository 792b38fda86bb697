-- The exchange rates to price at, as percentages of today's.
SELECT 100 AS fx_percent
