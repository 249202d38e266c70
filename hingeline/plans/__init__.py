"""Predefined queries over a data directory of station observations.

Every query is a function ``(spark, data_dir) -> DataFrame`` that reads the directory's Parquet
tables and composes the library's operators. The README describes the tables. Most modules have a
companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
