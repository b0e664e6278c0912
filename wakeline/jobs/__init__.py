"""Runnable jobs: each takes a session and a folder of tables and returns a DataFrame.

These are the named entry points of the library. Each reads the tables it
needs from ``tables_dir`` (``<name>.parquet`` per table) and returns a lazy
DataFrame; jobs that write outputs take the output folder as an argument.
Where a job's result can be stated in plain SQL, the module carries that SQL as
a constant; the tests run it in DuckDB over the same tables and compare.
"""
