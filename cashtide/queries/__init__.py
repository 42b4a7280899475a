"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame`` over a directory of input tables.

Each query reads the raw tables and writes intermediate results to its own scratch store. Each module has a companion
``*_sql`` module with the equivalent DuckDB SQL; the tests compare their results.
"""
