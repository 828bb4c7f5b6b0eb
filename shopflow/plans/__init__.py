"""Batch jobs.  Each public job takes ``(spark, tables_dir)`` and returns a DataFrame.

Jobs with a stated exact result carry a DuckDB statement of it as a module
constant ending in ``_SQL``; the tests run both and compare.
"""
