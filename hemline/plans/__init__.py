"""Pricing jobs, from individual steps to the full weekly pipeline."""
