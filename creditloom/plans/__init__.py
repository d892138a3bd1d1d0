"""Predefined queries over a directory of the lender's Parquet tables.

Each query takes ``(spark, input_dir)`` and returns a DataFrame. The ``*_sql`` modules contain DuckDB SQL
reference implementations, which the tests compare with the corresponding Spark queries.
"""
