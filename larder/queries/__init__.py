"""Predefined queries over a directory of Parquet tables, each taking ``(spark, data_dir)``.

Each module has a matching ``_sql`` module with equivalent DuckDB SQL that is not optimized for
scale. It serves as a readable reference implementation, and the tests compare the two.
"""
