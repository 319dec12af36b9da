"""Predefined queries on a data directory: functions of `(spark, data_dir)` that return a DataFrame.

`sources.tables` declares the directory's tables. Queries that also write data take an `output`
path, which defaults to a new path in the shared checkpoint directory.

Each `*_SQL` constant is a reference implementation of the function above it in plain DuckDB SQL,
not written to scale. The tests compare each function's result with its reference query.
"""
