"""Samples and train/test splits of the flow table. Samples come in a preview and a working size."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flowsieve.functions.labels import is_benign_as_written
from flowsieve.operators import sampling
from flowsieve.operators.cleaning import union_by_name, with_class_labels
from flowsieve.runtime import run_in_parallel
from flowsieve.sources.catalog import network_flows


def _sample_at_sizes(
    flows: DataFrame,
    sample_fn: Callable[[DataFrame, int], DataFrame],
    sizes: Sequence[int],
    column: str = "target_rows",
) -> DataFrame:
    samples = run_in_parallel(
        flows.sparkSession, [partial(sample_fn, flows, size) for size in sizes]
    )
    return union_by_name(
        [
            sample.withColumn(column, lit(size).cast("bigint"))
            for size, sample in zip(sizes, samples)
        ]
    )


def _select_with_class_labels(flows: DataFrame, *columns: str) -> DataFrame:
    return with_class_labels(flows).select(*columns)


def working_sample(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = (1_000, 50_000)
) -> DataFrame:
    """Return the class-proportional sample of timestamped flows used for analysis."""
    sampled_df = _sample_at_sizes(
        network_flows(spark, data_dir), sampling.working_sample, sizes
    )
    return _select_with_class_labels(
        sampled_df, "target_rows", "row_id", "timestamp", "label"
    )


def stratified_fraction_sample(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = (1_000, 50_000)
) -> DataFrame:
    """Sample the same fraction of benign and attack flows, with a minimum of 5%."""
    sampled_df = _sample_at_sizes(
        network_flows(spark, data_dir), sampling.fraction_sample, sizes
    )
    return _select_with_class_labels(sampled_df, "target_rows", "row_id", "label")


def stratified_quota_sample(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = (1_000, 200_000)
) -> DataFrame:
    """Downsample the flow table to each target size, preserving class proportions."""
    sampled_df = _sample_at_sizes(
        network_flows(spark, data_dir), sampling.quota_sample, sizes
    )
    return _select_with_class_labels(sampled_df, "target_rows", "row_id", "label")


def cap_per_class(
    spark: SparkSession,
    data_dir: str,
    caps: Sequence[int] = (1_000, 150_000),
    view: str = "capped_flows",
) -> DataFrame:
    """Return a roughly balanced sample, capping each class as defined by ``is_benign_as_written``.

    The sampled flows are also registered, with all their columns, as the temporary view ``view``.
    """
    flows = network_flows(spark, data_dir).withColumn(
        "is_benign", is_benign_as_written()
    )

    def sample_per_class(df: DataFrame, cap: int) -> DataFrame:
        return sampling.ranked_sample(df, col("is_benign"), cap)

    _sample_at_sizes(flows, sample_per_class, caps, "row_cap").createOrReplaceTempView(
        view
    )
    return spark.table(view).select("row_cap", "is_benign", "draw_number", "row_id")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign flows to an exact 70/30 train/test split."""
    split_df = sampling.random_split(network_flows(spark, data_dir))
    return _select_with_class_labels(split_df, "row_id", "label", "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign flows to an 80/20 train/test split, stratified by class."""
    split_df = sampling.stratified_split(network_flows(spark, data_dir))
    return _select_with_class_labels(split_df, "row_id", "label", "split")
