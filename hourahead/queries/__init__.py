"""Predefined jobs and reports over a snapshot: a directory with one ``<name>.parquet`` per table.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write use a new store
initialized from the snapshot, so the snapshot is never modified. Where a result can be expressed
in plain SQL, a ``*_SQL`` constant next to the function holds the equivalent DuckDB query, and the
tests compare the two.
"""
