"""Reports, audits and data profiling for DataFrames from a store or any other source.

Unless documented otherwise, ``orders`` and ``lines`` must have one row per key.
"""
