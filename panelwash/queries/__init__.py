"""Predefined queries over a study directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains the Parquet tables ``readings``, ``late_readings``, ``clock_readings`` and ``variable_rules``.
Queries that run an end-to-end job write its output to shared scratch storage and read the result back from there.

A ``<QUERY>_SQL`` constant next to a query is its reference implementation in plain DuckDB SQL, not designed to scale.
The tests check each query against its reference SQL.
"""
