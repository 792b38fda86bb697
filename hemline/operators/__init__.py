"""DataFrame transforms for the pricing rules and their underlying relational operations."""
