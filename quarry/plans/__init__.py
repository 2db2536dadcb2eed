"""End-to-end jobs over the raw tables of a data folder.

Every job is a function ``job(spark, data_dir, **parameters) -> DataFrame``.
Jobs that must persist output write below the shared folder named by
``spark.checkpoint.dir`` (see ``quarry.session``) and return what they read
back. Module-level ``*_SQL`` constants state the same results in plain SQL over
the raw tables; the test suite runs them in DuckDB and compares.
"""
