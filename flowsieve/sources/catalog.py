"""Table readers for a data directory. Each table is a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowsieve.sources.csv_delivery import CsvDelivery, delivery_from_tables


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def network_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flow table: one row per bidirectional flow, keyed by ``row_id``."""
    return _read_table(spark, data_dir, "network_flows")


def flow_schema(spark: SparkSession, data_dir: str) -> StructType:
    """Return the target schema for loads: the flow table's schema without ``row_id``."""
    return network_flows(spark, data_dir).drop("row_id").schema


def flow_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read months of historical flows, which retain only timestamp, port, protocol and label."""
    return _read_table(spark, data_dir, "flow_history")


def sensor_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flows from the live sensor feed, which has a reduced schema and may have duplicates."""
    return _read_table(spark, data_dir, "sensor_flows")


def detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluated detectors: ``detector_id``, ``trial`` and ``model_name``."""
    return _read_table(spark, data_dir, "detectors")


def detector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of detector predictions for stored flows."""
    return _read_table(spark, data_dir, "detector_scores")


def csv_archive(spark: SparkSession, data_dir: str) -> CsvDelivery:
    """Read archived raw flow meter exports from the ``csv_files`` and ``csv_lines`` tables."""
    return delivery_from_tables(
        _read_table(spark, data_dir, "csv_files"),
        _read_table(spark, data_dir, "csv_lines"),
    )
