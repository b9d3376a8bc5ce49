"""Reports on attacks over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from flowsieve.functions.labels import attack_type
from flowsieve.operators import series
from flowsieve.sources import sensors
from flowsieve.sources.catalog import network_flows, sensor_flows

BUCKET_MINUTES = (15, 50, 360)


def attacks_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attacks per hour from the first flow to the last, filling gaps with zero."""
    hourly = series.attack_series(network_flows(spark, data_dir))
    return hourly.select(col("period").alias("hour_start"), "attacks")


def attacks_per_bucket(
    spark: SparkSession, data_dir: str, widths: Sequence[int] = BUCKET_MINUTES
) -> DataFrame:
    """Count attacks per time bucket for each of ``widths`` (in minutes), filling gaps with zero."""
    buckets = series.series_per_width(network_flows(spark, data_dir), widths)
    return buckets.select(
        "width_minutes", col("period").alias("bucket_start"), "attacks"
    )


def attacks_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows and attacks per day, week and month, filling gaps with zero."""
    periods = series.calendar_series(network_flows(spark, data_dir))
    return periods.select(
        "grain", to_date("period").alias("period_start"), "flows", "attacks"
    )


def attacks_per_hour_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled hourly series for each attack type over a shared time range."""
    hourly = series.series_by_attack_type(network_flows(spark, data_dir))
    return hourly.select("attack_type", col("period").alias("hour_start"), "attacks")


def attacks_per_day_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled daily series for each attacked host over a shared date range."""
    daily = series.series_by_host(network_flows(spark, data_dir), "day")
    return daily.select(
        "dst_ip", to_date("period").alias("flow_date"), "flows", "attacks"
    )


def sensor_attacks_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled hourly series per sensor from distinct records with plausible timestamps."""
    records = (
        sensors.with_parsed_timestamps(sensor_flows(spark, data_dir))
        .select("record_id", "sensor", "timestamp", "label")
        .filter(sensors.has_plausible_timestamp())
        .distinct()
    )
    return series.attack_series(records, keys=["sensor"]).withColumnRenamed(
        "period", "hour_start"
    )


def attack_daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each attack type's hour-of-day seasonality, which the seasonal forecasts rely on."""
    hourly = series.series_by_attack_type(network_flows(spark, data_dir))
    return series.compute_daily_seasonality(hourly, ["attack_type"])


def attack_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an attack type exceeded twice its median daily count, with the peak hour."""
    flows = network_flows(spark, data_dir).withColumn("attack_type", attack_type())
    return series.find_spike_days(flows, ["attack_type"])


def forecastable_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each attacked port has enough history for a seasonal forecast."""
    flows = network_flows(spark, data_dir).filter(col("dst_port").isNotNull())
    return series.series_lengths(flows, ["dst_port"])


def sampled_attack_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily attack counts and their standard errors from a 5% sample."""
    return series.estimate_daily_attacks(network_flows(spark, data_dir))
