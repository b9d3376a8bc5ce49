"""Data quality reports on raw CSV files before ingestion."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.sources import csv_flows, csv_profiles
from flowsieve.sources.catalog import csv_archive, flow_schema


def csv_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file would be loaded, rejected or ignored, and why."""
    delivery = csv_archive(spark, data_dir)
    parsed_lines = csv_flows.parse_lines(delivery, flow_schema(spark, data_dir))
    return csv_flows.compute_file_status(delivery, parsed_lines).drop("file_id")


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each header field's column name, inferred type and whether it maps to the flow schema."""
    table_columns = flow_schema(spark, data_dir).names
    return csv_profiles.detect_schema_drift(csv_archive(spark, data_dir), table_columns)


def csv_timestamp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's time range and its counts of missing and unparseable timestamps."""
    return csv_profiles.timestamp_coverage(csv_archive(spark, data_dir))
