"""Deterministic, exact-size sampling and train/test splits.

Each flow gets a random key derived from its ``row_id``, and a sample takes the lowest keys of each
class. Sizes are therefore exact, all flows of a class are equally likely, and the result does not
depend on the order or partitioning of the input. Quotas are computed with exact arithmetic.
"""

import math
from collections.abc import Hashable, Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from flowsieve.functions.draws import DEFAULT_SEED, random_bits
from flowsieve.functions.labels import is_attack
from flowsieve.operators.cleaning import drop_null_timestamps, require_columns
from flowsieve.operators.selection import KeyRanks

StratumSizes = Mapping[Hashable, int]

MIN_SAMPLE_FRACTION = Fraction(1, 20)
RANDOM_TEST_FRACTION = 0.3
STRATIFIED_TEST_FRACTION = 0.2


def fraction_quotas(
    sizes: StratumSizes, target_rows: int, table_rows: int
) -> dict[Hashable, int]:
    """Compute quotas at the sampling fraction ``target_rows / table_rows``, clamped to 5-100%."""
    fraction = min(max(Fraction(target_rows, table_rows or 1), MIN_SAMPLE_FRACTION), 1)
    return {stratum: round(fraction * size) for stratum, size in sizes.items()}


def proportional_quotas(sizes: StratumSizes, target_rows: int) -> dict[Hashable, int]:
    """Scale strata down proportionally to ``target_rows``, rounding up so that none is dropped."""
    scale = min(Fraction(target_rows, sum(sizes.values()) or 1), 1)
    return {stratum: math.ceil(scale * size) for stratum, size in sizes.items()}


def apportion(sizes: StratumSizes, total_quota: int) -> dict[Hashable, int]:
    """Allocate exactly ``total_quota`` by largest remainder; ties go to the higher stratum key."""
    total_rows = sum(sizes.values())
    quotas = {
        stratum: total_quota * size // total_rows for stratum, size in sizes.items()
    }
    by_remainder = sorted(
        sizes, key=lambda stratum: (total_quota * sizes[stratum] % total_rows, stratum)
    )
    for _ in range(total_quota - sum(quotas.values())):
        quotas[by_remainder.pop()] += 1
    return quotas


def rank_randomly(
    flows: DataFrame, stratum: Column, salt: str, seed: int = DEFAULT_SEED
) -> KeyRanks:
    """Rank flows randomly within each stratum. A null ``row_id`` raises an error."""
    require_columns(flows, "row_id")
    key = when(col("row_id").isNotNull(), random_bits("row_id", salt, seed))
    return KeyRanks(flows, key, stratum)


def _rank_randomly_by_class(flows: DataFrame, salt: str, seed: int) -> KeyRanks:
    require_columns(flows, "label")
    return rank_randomly(flows, is_attack(), salt, seed)


def fraction_sample(
    flows: DataFrame, target_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample the same fraction of benign and attack flows; see ``fraction_quotas``."""
    ranks = _rank_randomly_by_class(flows, "fraction sample", seed)
    quotas = fraction_quotas(
        ranks.sizes, target_rows, table_rows=sum(ranks.sizes.values())
    )
    return flows.filter(ranks.lowest(quotas))


def quota_sample(
    flows: DataFrame, target_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Downsample to ``target_rows``, or one more due to rounding, preserving class proportions."""
    ranks = _rank_randomly_by_class(flows, "quota sample", seed)
    return flows.filter(ranks.lowest(proportional_quotas(ranks.sizes, target_rows)))


def working_sample(
    flows: DataFrame, target_rows: int | None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample timestamped flows for analysis, or return all of them if ``target_rows`` is None.

    This combines a fraction sample and a subsequent quota sample in a single step. The fraction is
    based on the full table size, so null timestamps leave the sample slightly below the target.
    """
    require_columns(flows, "label")
    if target_rows is None:
        return drop_null_timestamps(flows)
    has_timestamp = (
        col("timestamp").isNotNull() if "timestamp" in flows.columns else lit(True)
    )
    ranks = rank_randomly(
        flows, when(has_timestamp, is_attack()), "working sample", seed
    )
    class_sizes = {
        stratum: size for stratum, size in ranks.sizes.items() if stratum is not None
    }
    quotas = fraction_quotas(
        class_sizes, target_rows, table_rows=sum(ranks.sizes.values())
    )
    return drop_null_timestamps(flows).filter(
        ranks.lowest(proportional_quotas(quotas, target_rows))
    )


def capped_sample(
    flows: DataFrame, stratum: Column, cap: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample at most ``cap`` flows from each stratum.

    Samples can be updated incrementally: resampling one together with new flows gives the same
    result as sampling all the flows at once.
    """
    ranks = rank_randomly(flows, stratum, "capped sample", seed)
    return flows.filter(ranks.lowest(dict.fromkeys(ranks.sizes, cap)))


def ranked_sample(
    flows: DataFrame, stratum: Column, cap: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the ``capped_sample`` flows with their 1-based rank per stratum in ``draw_number``."""
    ranks = rank_randomly(flows, stratum, "capped sample", seed)
    return ranks.numbered(
        flows.filter(ranks.lowest(dict.fromkeys(ranks.sizes, cap))), "draw_number"
    )


def _assign_split(flows: DataFrame, ranks: KeyRanks, test_fraction: float) -> DataFrame:
    if not 0 < test_fraction < 1:
        raise ValueError("The test share must lie between 0 and 1")
    test_rows = math.ceil(Fraction(str(test_fraction)) * sum(ranks.sizes.values()))
    is_test = ranks.lowest(apportion(ranks.sizes, test_rows))
    return flows.withColumn("split", when(is_test, "test").otherwise("train"))


def random_split(
    flows: DataFrame,
    test_fraction: float = RANDOM_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``: ``test`` for ``test_fraction`` of the flows, rounded up, else ``train``."""
    return _assign_split(
        flows, rank_randomly(flows, lit(True), "random split", seed), test_fraction
    )


def stratified_split(
    flows: DataFrame,
    test_fraction: float = STRATIFIED_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split like ``random_split``, preserving class proportions in the training and test sets."""
    return _assign_split(
        flows, _rank_randomly_by_class(flows, "stratified split", seed), test_fraction
    )


def get_training_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows assigned to the training set."""
    return split_df.filter(col("split") == "train")


def get_test_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows assigned to the test set."""
    return split_df.filter(col("split") == "test")
