"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A query runs an operator or job with fixed arguments and reads its tables from ``NAME.parquet``.
Any files it writes go under ``spark.checkpoint.dir``. Where the result can be expressed in plain
SQL, a matching ``..._SQL`` constant holds the DuckDB reference query that tests compare against.
"""
