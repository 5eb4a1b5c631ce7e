"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. A query that writes tables uses its own
temporary warehouse under the session's scratch directory; use ``cotrend.jobs`` to persist them.
The ``*_sql`` modules define equivalent queries in DuckDB SQL, and the tests compare the results.
"""
