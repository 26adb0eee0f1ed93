"""Storage layer: the Parquet store and its SQL views, databases, text files and scratch tables."""
