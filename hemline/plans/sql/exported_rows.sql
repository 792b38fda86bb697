-- The accepted lines of the exports, as rows of the seasonal feed.
-- uses: ingest_feed_exports
SELECT 'products' AS feed, * FROM ingest_feed_exports WHERE status = 'ok'
