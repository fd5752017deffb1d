"""Analytical queries for each domain, written as DataFrame transformations.

Unless documented otherwise, string comparisons are exact and duplicate rows are counted. Facts are
aggregated before being joined to lookup tables, so those joins see one row per code regardless of
skew, and Spark chooses the join strategy from runtime size statistics.
"""
