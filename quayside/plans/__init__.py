"""End-to-end pipelines that run the jobs over a directory of exported feed tables.

Each pipeline is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Pipelines that write tables use a
new lakehouse under ``spark.checkpoint.dir``, so existing lakehouses are never modified. Each module has a companion
``_sql`` module with equivalent DuckDB queries, and the tests compare their results.
"""
