"""SMOTE oversampling to balance two classes.

See Chawla et al., "SMOTE: Synthetic Minority Over-sampling Technique", JAIR 16, 2002. The input is
a DataFrame from ``features.build_feature_table``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when, zip_with

from flowsieve.functions.draws import DEFAULT_SEED, random_below, random_fraction
from flowsieve.operators.cleaning import union_by_name
from flowsieve.operators.joins import MAX_BROADCAST_ROWS
from flowsieve.operators.neighbours import (
    DEFAULT_NEIGHBOURS,
    APPROX_RADIUS_FACTOR,
    find_nearest_neighbours,
)
from flowsieve.operators.sampling import rank_randomly
from flowsieve.runtime import materialize, create_local_dataframe

_SYNTHETIC_SCHEMA = "is_attack int, base_row_id bigint, neighbour_row_id bigint, gap double, features array<double>"


@dataclass(frozen=True)
class MinorityClass:
    """The minority class's examples, row count and number of rows needed to match the majority."""

    is_attack: int
    points: DataFrame
    rows: int
    shortfall: int


def find_minority_class(examples: DataFrame) -> MinorityClass:
    """Return the class with fewer examples, or the attack class on a tie."""
    attack_rows, total_rows = examples.agg(
        count_if(col("is_attack") == 1), count("*")
    ).first()
    rows = min(attack_rows, total_rows - attack_rows)
    is_attack = int(attack_rows == rows)
    points = examples.filter(col("is_attack") == is_attack).select("row_id", "features")
    return MinorityClass(
        is_attack, materialize(points), rows, shortfall=total_rows - 2 * rows
    )


def generate_synthetic_examples(
    examples: DataFrame,
    k_neighbours: int = DEFAULT_NEIGHBOURS,
    radius_factor: float = APPROX_RADIUS_FACTOR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate enough synthetic minority examples to balance the classes.

    Each is interpolated at a uniform random ``gap`` between a uniformly sampled base example and
    one of its nearest neighbours. The result is empty if the minority has fewer than two examples.
    """
    spark = examples.sparkSession
    minority = find_minority_class(examples)
    if minority.rows < 2 or minority.shortfall == 0:
        return create_local_dataframe(spark, [], _SYNTHETIC_SCHEMA)

    ids = minority.points.select("row_id")
    numbered_ids = rank_randomly(ids, lit(True), "base order", seed).numbered(
        ids, "number"
    )
    effective_k = min(k_neighbours, minority.rows - 1)
    samples = spark.range(minority.shortfall).select(
        (random_below(minority.rows, "id", "base", seed) + 1).alias("number"),
        (random_below(effective_k, "id", "neighbour", seed) + 1)
        .cast("int")
        .alias("place"),
        random_fraction("id", "gap", seed).alias("gap"),
    )
    # A neighbour at distance 0 equals its base. Join on the base instead, so the first few rows
    # of a heavily duplicated point do not become hot keys.
    neighbour_key = when(col("distance") > 0, col("neighbour_row_id")).otherwise(
        col("row_id")
    )
    neighbour_pairs = find_nearest_neighbours(
        minority.points, k_neighbours, radius_factor
    ).join(numbered_ids, "row_id")
    # Spark estimates an array's size as one element, so choose the join strategy by row count.
    points = minority.points.hint(
        "broadcast" if minority.rows <= MAX_BROADCAST_ROWS else "merge"
    )
    sampled_pairs = (
        samples.join(
            neighbour_pairs.withColumn("far_end", neighbour_key), ["number", "place"]
        )
        .join(points.toDF("far_end", "neighbour"), "far_end")
        .join(points.toDF("row_id", "base"), "row_id")
    )
    interpolated = zip_with("base", "neighbour", lambda x, y: x + col("gap") * (y - x))
    return sampled_pairs.select(
        lit(minority.is_attack).alias("is_attack"),
        col("row_id").alias("base_row_id"),
        "neighbour_row_id",
        "gap",
        interpolated.alias("features"),
    )


def balance_classes(
    examples: DataFrame,
    k_neighbours: int = DEFAULT_NEIGHBOURS,
    radius_factor: float = APPROX_RADIUS_FACTOR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Union the original examples with SMOTE examples, flagged by the ``synthetic`` column."""
    synthetic = generate_synthetic_examples(examples, k_neighbours, radius_factor, seed)
    original = examples.withColumn("synthetic", lit(False))
    return union_by_name([original, synthetic.withColumn("synthetic", lit(True))])
