-- Exchange rates from a tenth below today's to a tenth above.
SELECT unnest([90, 95, 100, 105, 110]) AS fx_percent
