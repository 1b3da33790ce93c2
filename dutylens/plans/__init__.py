"""Predefined jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write output also take an ``output_dir``. Reuse the same directory to overwrite or resume
an earlier run; if it is omitted, they write to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql.py`` with DuckDB reference queries for the jobs that can
be expressed in SQL. The tests compare job output against these queries.
"""
