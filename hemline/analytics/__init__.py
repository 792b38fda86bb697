"""Reports on inventory, sales and the impact of the markdown rules."""
