-- Each carry-over row of the default run twice: with the feed's movements and with the ledger's.
-- uses: default_run, reconcile_carryover_movements
SELECT
    run.* REPLACE (
        if(from_ledger, received, received_lm) AS received_lm,
        if(from_ledger, returned, returned_lm) AS returned_lm,
        if(from_ledger, sold, sold_lm) AS sold_lm,
        if(from_ledger, coalesce(mean_receipt_date, calc_date), received_on) AS received_on
    )
FROM (
    SELECT *, row_number() OVER () AS feed_row, unnest([false, true]) AS from_ledger
    FROM default_run
    WHERE feed = 'carryover'
) run
LEFT JOIN reconcile_carryover_movements booked ON booked.sku = run.sku
