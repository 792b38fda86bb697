"""Statistical models fitted to the feeds, the ledger and the price archive."""
