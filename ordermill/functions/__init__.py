"""Column expressions for working with values in the export format."""
