"""Structured Streaming jobs over watched directories.

None of them uses a watermark: late orders are always counted, and duplicates are detected however
late they arrive. Given complete files in arrival order, each job produces the same result
regardless of micro-batch boundaries.
"""
