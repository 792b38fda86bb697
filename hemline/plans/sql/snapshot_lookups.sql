-- uses: stacked_lookups
SELECT * REPLACE (nullif(lookup_key, '') AS lookup_key) FROM stacked_lookups
