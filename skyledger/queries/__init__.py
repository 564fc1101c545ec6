"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write tables use a scratch warehouse in the shared directory and never modify the inputs,
so they are safe for trying out a job. Each ``<topic>_sql`` module provides reference DuckDB SQL for
``<topic>``, and the tests compare the results of the two.
"""
