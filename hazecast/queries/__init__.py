"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries never modify the directory: jobs that write output run against a scratch warehouse. Where a result can be
expressed in SQL, ``sql/<query>.sql`` provides a DuckDB reference implementation that the tests compare against.
"""
