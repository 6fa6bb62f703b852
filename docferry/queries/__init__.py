"""Entry points that run each job and report on a directory of Parquet tables: ``query(spark, data_dir) -> DataFrame``.

The input directory is never modified. Jobs that change state or write objects perform real writes,
but in a new workspace under ``spark.checkpoint.dir``, so each query is an isolated dry run of its job.

Most queries have a matching ``..._SQL`` constant: an independent reference implementation in DuckDB
SQL, over views named after the tables. The tests compare the two results.
"""
