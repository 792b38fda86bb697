-- Both feeds, the seasonal one after its edits.
-- uses: edited_rows
SELECT * EXCLUDE (change_id, changed_at, op) FROM edited_rows
UNION ALL BY NAME
SELECT 'carryover' AS feed, * FROM carryover
