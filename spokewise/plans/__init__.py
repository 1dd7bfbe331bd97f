"""Named queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the input tables (see :mod:`spokewise.sources.tables`). Queries that write
files also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Where a query can be expressed in SQL, the adjacent ``<NAME>_SQL`` constant is a DuckDB reference
implementation, written for clarity rather than scale. The tests validate the query against it.
"""
