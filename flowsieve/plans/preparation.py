"""Feature preparation for training: derived measures, profiling, scaling and class balancing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowsieve.functions import flow_measures
from flowsieve.functions.labels import CLASSES
from flowsieve.operators import features, neighbours, oversampling, sketches
from flowsieve.operators.features import FeatureSet
from flowsieve.runtime import resolve_output_dir
from flowsieve.sources.catalog import network_flows, sensor_flows
from flowsieve.sources.tables import ParquetTable


def flow_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive bytes and packets per second for sensor records, which only provide counters."""
    rates = flow_measures.compute_rates()
    return sensor_flows(spark, data_dir).withColumns(rates).select("record_id", *rates)


def packet_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive packet-length statistics for sensor records, which only provide min and max values."""
    length_stats = flow_measures.compute_packet_length_stats()
    return (
        sensor_flows(spark, data_dir)
        .withColumns(length_stats)
        .select("record_id", *length_stats)
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile features by class to find missing, infinite and constant values before training."""
    return features.profile_features(network_flows(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-class feature quantiles, which describe heavy tails better than means do."""
    return sketches.approx_feature_quantiles(network_flows(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each flow to an imputed numeric feature array with a 0/1 target."""
    flows = network_flows(spark, data_dir)
    return features.build_feature_table(flows, FeatureSet.of(flows))


def scaled_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scale the features to unit standard deviation and append each flow's unscaled protocol.

    The divisors are saved as ``divisors``; use ``FeatureSet.from_frame`` to reuse them on new flows.
    """
    flows = network_flows(spark, data_dir)
    scaling = features.fit_scaling(flows)
    divisors_table = ParquetTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/divisors"
    )
    divisors_table.replace(scaling.to_frame(spark))
    return flows.select("row_id", scaling.values().alias("features"))


def _load_scaled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    flows = network_flows(spark, data_dir)
    return features.build_feature_table(flows, FeatureSet.of(flows).scaled_to(flows))


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest same-class neighbours of each minority-class flow."""
    minority = oversampling.find_minority_class(_load_scaled_examples(spark, data_dir))
    return neighbours.find_nearest_neighbours(minority.points)


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per minority-class flow, searching far fewer cells."""
    minority = oversampling.find_minority_class(_load_scaled_examples(spark, data_dir))
    return neighbours.find_nearest_neighbours(
        minority.points, reach=neighbours.APPROX_RADIUS_FACTOR
    )


def oversample_minority(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Balance the classes by oversampling the minority class and return the synthetic flows.

    They are written to ``balanced`` along with all original flows and flagged as ``synthetic``.
    """
    table = ParquetTable(spark, f"{resolve_output_dir(spark, out_dir)}/balanced")
    table.replace(oversampling.balance_classes(_load_scaled_examples(spark, data_dir)))
    label = CLASSES.name(col("is_attack") == 1).alias("label")
    synthetic_df = table.read().filter("synthetic")
    return synthetic_df.select(
        label, "base_row_id", "neighbour_row_id", "gap", "features"
    )
