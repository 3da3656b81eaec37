"""Predefined queries. Each takes a Spark session and the directory of the input tables, and returns a DataFrame.

Queries that save state or export files write to a new directory under ``spark.checkpoint.dir``; the jobs in
:mod:`fakesift.plans` and :mod:`fakesift.streaming` take persistent paths. Each ``<topic>_sql`` module holds DuckDB SQL
reference implementations of the queries in ``<topic>``, which the tests use to verify their results.
"""
