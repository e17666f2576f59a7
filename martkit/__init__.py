"""martkit: turn wide, messy order-line extracts into a checked dimensional model on Spark.

Jobs profile a raw extract, clean and split it exactly, normalise the main part into a
snowflake of dimension and fact tables with deterministic ids, store it, verify it cell by
cell, and keep it current from a change feed, in batch or as a stream.
"""
