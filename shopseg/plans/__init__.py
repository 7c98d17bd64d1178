"""The named jobs. Each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the catalogue tables as ``<name>.parquet``.
Where a job's result can be stated in plain SQL, the SQL sits beside the job
as a ``*_SQL`` constant (DuckDB dialect, over views named like the tables) so
that tests can compare the two engines.
"""
