"""Composed plans: the warehouse layers and the jobs that run over the source tables.

Every job is a function of ``(spark, source_dir)`` returning a DataFrame;
``source_dir`` holds one Parquet file per raw table.
"""
