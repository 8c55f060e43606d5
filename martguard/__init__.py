"""martguard: load a star-schema warehouse with Spark and check that its numbers are right.

Operators ingest master data under declared text schemas, refresh dimensions
idempotently behind quality gates, build classified facts, and trace wrong
totals to duplicate keys, join fan-out, missing master rows or mixed-type
input. Each one is a function from DataFrames to a DataFrame.
"""

__version__ = "0.1.0"
