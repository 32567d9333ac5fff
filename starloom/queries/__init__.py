"""Entry points that run each job or report on a folder of source tables: ``query(spark, folder)``.

A query that needs a warehouse builds one in a new directory under ``spark.checkpoint.dir`` and
returns the stored data. Each module has a companion ``*_sql`` module that computes the same results
in DuckDB SQL, directly from the source tables; the tests compare the two.
"""
