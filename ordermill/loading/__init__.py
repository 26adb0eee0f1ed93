"""Load and table maintenance jobs. Each job updates its target in a single transaction."""
