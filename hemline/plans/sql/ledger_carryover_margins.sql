-- uses: carried_stock
-- reads run_rows from ledger_run
SELECT
    sku,
    co_status,
    max(coverage) FILTER (NOT from_ledger) AS feed_coverage,
    max(coverage) FILTER (from_ledger) AS coverage,
    max(new_tm) FILTER (NOT from_ledger) AS feed_tm,
    max(new_tm) FILTER (from_ledger) AS new_tm
FROM carried_stock
GROUP BY feed_row, sku, co_status
