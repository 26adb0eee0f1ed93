"""Models trained on the stored tables, each evaluated against a simple baseline."""
