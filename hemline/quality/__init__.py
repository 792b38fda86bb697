"""Data quality checks for a run's inputs and the prices it produces."""
