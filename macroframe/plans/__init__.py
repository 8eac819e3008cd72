"""End-to-end batch jobs. Each is called as ``job(spark, data_dir, ...)`` and returns a DataFrame.

A job that writes data takes a ``location``, which defaults to a new directory under
``spark.checkpoint.dir``. Each package's ``sql`` directory holds equivalent reference queries in DuckDB SQL.
"""
