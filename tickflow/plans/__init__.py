"""End-to-end jobs over the quote tables.

Each module exposes DataFrame-level steps (``DataFrame -> DataFrame``) and
named jobs taking ``(spark, base_dir)``, where ``base_dir`` holds the tables as
``<name>.parquet``. Where a job's result can be stated in plain SQL, the SQL
sits beside it as a module constant; tests run it on DuckDB over the same
tables and compare.
"""
