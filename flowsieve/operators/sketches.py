"""Sketch-based approximate aggregations whose memory does not grow with the number of flows."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    to_date,
    when,
    xxhash64,
)

from flowsieve.functions.arrays import string_array_literal
from flowsieve.functions.labels import CLASSES, attack_type, is_attack
from flowsieve.functions.names import quoted
from flowsieve.functions.numbers import is_finite_sql
from flowsieve.operators.cleaning import drop_null_timestamps, get_existing_columns
from flowsieve.operators.features import FeatureSet, get_feature_name
from flowsieve.operators.ranking import DEFAULT_TOP_N, top_n_per_group
from flowsieve.operators.summaries import PORT_COLUMNS
from flowsieve.runtime import create_local_dataframe

# Counters per frequent-items sketch. Keeps the count error below 1/2,000 of the total flow count.
TRACKED_PORTS = 4_000
# Partial sketches are first merged in this many groups to avoid a single-task bottleneck.
MERGE_GROUPS = 256
BUCKETS_PER_RANK = 16

# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14

# A KLL sketch of this size has a rank error within 1/2,700 at 99% confidence.
KLL_SIZE = 8_000
QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)


def _unpivot_ports(flows: DataFrame) -> DataFrame:
    """Unpivot to one row per flow and non-null ``port_column``, with ``port`` cast to string."""
    port_columns = get_existing_columns(flows, PORT_COLUMNS)
    ports = array(*(col(quoted(name)).cast("string") for name in port_columns)).cast(
        "array<string>"
    )
    exploded = flows.select(posexplode(ports).alias("position", "port")).dropna()
    return exploded.select(
        get(string_array_literal(port_columns), "position").alias("port_column"), "port"
    )


def _count_sampled_ports(ports: DataFrame, top_n: int) -> DataFrame:
    """Compute exact counts for a sample of ports per column: the minimum in each hash bucket."""
    bucket = pmod(xxhash64("port"), lit(BUCKETS_PER_RANK * top_n)).alias("bucket")
    sampled = (
        ports.groupBy("port_column", bucket)
        .agg(F.min("port").alias("port"))
        .drop("bucket")
    )
    return (
        ports.join(broadcast(sampled), sampled.columns)
        .groupBy(*sampled.columns)
        .count()
    )


def approx_top_ports(flows: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Estimate the most frequent ports per port column using mergeable frequent-items sketches.

    A sketch only returns ports whose counts exceed its error bound and cannot rank the rest.
    If it returns fewer than ``top_n``, the list is padded with exact counts of sampled ports.
    """
    max_tracked = max(TRACKED_PORTS, top_n)
    top_ports = (
        _with_merge_group(_unpivot_ports(flows))
        .groupBy("port_column", "merge_group")
        .agg(F.expr(f"approx_top_k_accumulate(port, {max_tracked})").alias("sketch"))
        .groupBy("port_column")
        .agg(
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_n})"
            )
        )
    )
    ports_by_column = dict(top_ports.collect())
    counts = {
        (column, port): count
        for column in ports_by_column
        for port, count in ports_by_column[column]
    }
    if columns_to_pad := [
        column for column in ports_by_column if len(ports_by_column[column]) < top_n
    ]:
        exact_counts = _count_sampled_ports(
            _unpivot_ports(flows).filter(col("port_column").isin(columns_to_pad)), top_n
        )
        counts |= {
            (column, port): count for column, port, count in exact_counts.collect()
        }
    estimates = [(*key, count) for key, count in counts.items()]
    estimates_df = create_local_dataframe(
        flows.sparkSession,
        estimates,
        "port_column string, port string, estimated_flows bigint",
    )
    ranked = top_n_per_group(
        estimates_df, ["port_column"], [desc("estimated_flows"), "port"], top_n
    )
    return ranked.select("port_column", "place", "port", "estimated_flows")


def _approx_distinct(column: str) -> Column:
    """Return a HyperLogLog distinct-count aggregate that depends only on the set of values.

    Values are hashed because the sketch ignores empty strings. The self-union forces the estimate
    to come from the registers, which are unaffected by input order and duplicates.
    """
    sketch = hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), HLL_PRECISION
    )
    return hll_sketch_estimate(hll_union(sketch, sketch))


def approx_attack_sources(flows: DataFrame) -> DataFrame:
    """Estimate the number of distinct sources, targets and ports per attack type and day."""
    return (
        drop_null_timestamps(flows)
        .filter(is_attack())
        .groupBy(
            attack_type().alias("attack_type"), to_date("timestamp").alias("flow_date")
        )
        .agg(
            F.count("*").alias("attacks"),
            _approx_distinct("src_ip").alias("sources"),
            _approx_distinct("dst_ip").alias("targets"),
            _approx_distinct("dst_port").alias("ports"),
        )
    )


def approx_feature_quantiles(
    flows: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    id_like: Collection[str] = (),
) -> DataFrame:
    """Compute the count and approximate quantiles of finite values per class and feature."""
    feature_names = FeatureSet.of(flows, id_like).names
    value_exprs = (f"double({quoted(name)})" for name in feature_names)
    sketches_sql = ", ".join(
        f"kll_sketch_agg_double(if({is_finite_sql(expr)}, {expr}, null), {KLL_SIZE})"
        for expr in value_exprs
    )
    finite_count = kll_sketch_get_n_double("sketch")
    probabilities = lit(list(quantiles.values()))
    quantile_values = when(
        finite_count > 0, kll_sketch_get_quantile_double("sketch", probabilities)
    )
    return (
        _with_merge_group(flows)
        .groupBy(CLASSES.of_label().alias("label"), "merge_group")
        .agg(F.expr(f"array({sketches_sql})").alias("sketches"))
        .select("label", posexplode("sketches").alias("position", "sketch"))
        .groupBy("label", "position")
        .agg(F.expr(f"kll_merge_agg_double(sketch, {KLL_SIZE})").alias("sketch"))
        .withColumn("points", quantile_values)
        .select(
            "label",
            get_feature_name(feature_names, "position").alias("feature"),
            finite_count.alias("finite_count"),
            *(get("points", index).alias(name) for index, name in enumerate(quantiles)),
        )
    )
