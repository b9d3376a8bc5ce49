"""Reports on traffic composition and ingestion data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowsieve.operators import audits, sketches, summaries
from flowsieve.operators.cleaning import drop_null_timestamps
from flowsieve.sources.catalog import network_flows, sensor_flows


def table_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range of the flow table."""
    return summaries.time_span(network_flows(spark, data_dir))


def raw_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows per raw label to expose class imbalance and inconsistent spellings."""
    return summaries.label_counts(network_flows(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count benign and attack flows, excluding those with a null timestamp."""
    return summaries.class_balance(drop_null_timestamps(network_flows(spark, data_dir)))


def top_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 destination ports and top 15 source ports by flow count."""
    top_values = summaries.top_values(
        network_flows(spark, data_dir), summaries.PORT_COLUMNS
    )
    return top_values.withColumnsRenamed(
        {"column_name": "port_column", "value_text": "port"}
    )


def top_protocols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 protocols by flow count, treating null as a separate value."""
    top_values = summaries.top_values(
        network_flows(spark, data_dir), summaries.PROTOCOL_COLUMNS
    )
    return top_values.select("place", col("value_text").alias("protocol"), "flows")


def sensor_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's most frequent ports and protocols, using the feed's column names."""
    return summaries.top_values(sensor_flows(spark, data_dir), keys=["sensor"])


def top_ports_by_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent destination ports for each attack type."""
    return summaries.top_ports_by_attack_type(network_flows(spark, data_dir))


def top_ports_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ports for each destination host, with flow and attack counts."""
    return summaries.top_ports_by_host(network_flows(spark, data_dir))


def host_attack_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attacks per host: count, distinct sources, time range and most frequent type."""
    return summaries.host_attack_summary(network_flows(spark, data_dir))


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each source file for duplicate loads and missing timestamps or IP addresses."""
    return audits.source_file_audit(network_flows(spark, data_dir))


def stored_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source file's stored rates against rates recomputed from its counters."""
    return audits.stored_rate_check(network_flows(spark, data_dir))


def approx_top_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent ports without keeping a counter for every distinct value."""
    return sketches.approx_top_ports(network_flows(spark, data_dir))


def approx_attack_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sources, targets and ports per attack type and day."""
    return sketches.approx_attack_sources(network_flows(spark, data_dir))
