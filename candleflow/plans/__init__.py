"""Predefined queries over a data directory.

Each query takes a SparkSession and the directory containing the input tables, and returns a
DataFrame. Queries that write tables use a new directory under ``spark.checkpoint.dir``. Each query
module has a matching ``*_sql`` module with equivalent DuckDB SQL, used as a reference in tests.
"""
