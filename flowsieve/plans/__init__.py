"""Batch jobs and reports.

A report is a function that takes a SparkSession and a data directory (see ``sources.catalog``) and
returns a DataFrame. Reports that also write files take ``out_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``. Each ``*_sql`` module reimplements the matching module's
reports in DuckDB SQL, as an independent reference to test them against.
"""
