"""Jobs and reports exposed as functions of ``(spark, data_dir)`` over a directory of Parquet tables.

Queries write their output files to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module
is the DuckDB SQL reference implementation of the matching PySpark module, and the tests compare the two.
"""
