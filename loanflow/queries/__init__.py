"""Predefined queries over a folder of loan tables.

Each query takes ``(spark, folder)`` and returns a DataFrame. The input folder is never modified;
any output is written to a new root under ``spark.checkpoint.dir``.

Queries that can be expressed in plain SQL have a matching ``*_SQL`` constant, written in DuckDB's
dialect over views named after the tables. The tests use it as a naive reference implementation
to validate the Spark version.
"""
