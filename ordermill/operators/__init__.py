"""Reusable DataFrame transformations for loads, streams and reports."""
