-- The uploaded prices after the day's edits.
-- uses: publish_upload_feed
-- reads raw_rows from edited_feeds
FROM publish_upload_feed
