"""Built-in jobs. Each takes a SparkSession and a dataset directory, and returns a DataFrame.

The dataset is read-only. Jobs that write output use a new work folder; see ``workspace``.
"""
