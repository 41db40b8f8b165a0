"""Built-in queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write files or tables use a scratch directory. Call the underlying job to choose the
output path. Each ``*_sql`` module holds the equivalent DuckDB SQL, used as a reference in tests.
"""
