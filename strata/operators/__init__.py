"""DataFrame operators: row filters, windows, joins, profiles and estimators.

Each operator takes and returns DataFrames and only composes built-in Spark
operations, so Catalyst sees the whole plan.
"""
