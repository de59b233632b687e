"""Analytical reports. Each takes a SparkSession and a dump, or its directory, and returns a DataFrame.

Unless documented otherwise, reports deduplicate to the last row per non-null key, as a keyed table would,
match ids and names exactly, and use star ratings as is, even outside the 1 to 5 range.
"""
