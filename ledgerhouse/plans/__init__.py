"""Predefined queries, each taking a Spark session and the directory that holds the input tables.

Queries that write tables accept a ``work_dir``, which defaults to a scratch directory that lasts
for the lifetime of the Spark application. Each module has a companion ``*_sql`` module with
equivalent DuckDB SQL, which the tests use as the reference for expected results.
"""
