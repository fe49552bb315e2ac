"""Runnable jobs over a folder of input tables: read, analyse, optionally store.

Each job takes ``(spark, base)``, where ``base`` holds one Parquet dataset per
input table, and returns its result as a DataFrame.
"""
