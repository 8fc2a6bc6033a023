"""Batch jobs, one module per subject area.

Each module provides DataFrame transformations, and queries of the form ``query(spark, data_dir)``
that run them on a directory of input tables. The matching ``*_sql`` module defines the same results
in DuckDB SQL, which the tests use as a reference.
"""
