"""Exact bottom-k selection per stratum, without sorting or shuffling the rows.

A window partitioned by a binary class would sort the whole table in two tasks, and
``orderBy().limit(k)`` sends k rows from every task to a single one. Instead, the k-th key is found
from successive histograms, each 4,096 times finer than the last: two narrow scans for up to 60
million random keys, three for up to 250 billion. The rows are then selected with a plain filter.
"""

from collections import defaultdict
from collections.abc import Hashable, Mapping
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    shiftright,
    when,
)

from flowsieve.functions.arrays import without_whole_stage_codegen
from flowsieve.runtime import create_local_dataframe

HISTOGRAM_BITS = 12
MAX_LISTED_KEYS = 16_384
MAX_STRATA = 32


class _Bucket(NamedTuple):
    low: int
    high: int
    rows: int

    @property
    def finer_shift(self) -> int:
        """The number of low key bits to drop when refining this bucket into a finer histogram."""
        if self.rows <= MAX_LISTED_KEYS:
            return 0
        return max((self.high - self.low).bit_length() - HISTOGRAM_BITS, 0)


def _find_bucket_for_rank(histogram: list[_Bucket], rank: int) -> tuple[_Bucket, int]:
    """Return the bucket containing the row at ``rank``, and that row's rank within the bucket."""
    for bucket in histogram:
        if rank <= bucket.rows:
            return bucket, rank
        rank -= bucket.rows
    raise RuntimeError("The table changed while rows were being selected from it")


class KeyRanks:
    """The distribution of a unique bigint ``key`` within each value of ``stratum``.

    The constructor scans the table once. At most ``MAX_STRATA`` strata are allowed, including null,
    which bounds the size of the histograms.
    """

    def __init__(self, df: DataFrame, key: Column, stratum: Column) -> None:
        self._frame = df
        self._key = key.cast("bigint")
        self._stratum = stratum
        self._coarse_shift = 64 - HISTOGRAM_BITS
        self._coarse = self._histograms(df, shiftright(self._key, self._coarse_shift))

    @property
    def sizes(self) -> dict[Hashable, int]:
        """The number of rows in each stratum."""
        return {
            stratum: sum(bucket.rows for bucket in histogram)
            for stratum, histogram in self._coarse.items()
        }

    def lowest(self, quotas: Mapping[Hashable, int]) -> Column:
        """Return a predicate that selects the lowest keys of each stratum, up to its quota."""
        cutoffs = self._last_keys(quotas)
        if not cutoffs:
            return lit(False)
        cutoff = self._by_stratum(
            {stratum: lit(key) for stratum, key in cutoffs.items()}
        )
        is_selected = coalesce(
            without_whole_stage_codegen(self._key <= cutoff), lit(False)
        )
        # Short-circuit on the key: it decides most rows and is far cheaper than the stratum.
        if len(cutoffs) == len(self._coarse):
            is_selected = (self._key <= min(cutoffs.values())) | is_selected
        return (self._key <= max(cutoffs.values())) & is_selected

    def numbered(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a 1-based rank per stratum to the full table or to rows selected by ``lowest``.

        Rows are ranked within their histogram bucket, then offset by the lower buckets' row counts.
        """
        base_slots = {
            stratum: index << HISTOGRAM_BITS for index, stratum in enumerate(self.sizes)
        }
        offsets = [
            (base_slots[stratum] + (bucket.low >> self._coarse_shift), offset)
            for stratum, histogram in self._coarse.items()
            for bucket, offset in zip(
                histogram, accumulate((b.rows for b in histogram), initial=0)
            )
        ]
        slot = shiftright(self._key, self._coarse_shift) + self._by_stratum(
            {stratum: lit(base_slot) for stratum, base_slot in base_slots.items()}
        )
        offsets_df = create_local_dataframe(
            rows.sparkSession, offsets, "_slot bigint, _below bigint"
        )
        rank_in_bucket = row_number().over(
            Window.partitionBy("_slot").orderBy(self._key)
        )
        return (
            rows.withColumn("_slot", slot)
            .join(broadcast(offsets_df), "_slot")
            .withColumn(name, col("_below") + rank_in_bucket)
            .drop("_slot", "_below")
        )

    def _last_keys(self, quotas: Mapping[Hashable, int]) -> dict[Hashable, int]:
        """Return the inclusive cutoff key for each stratum with a positive quota."""
        ranks = {
            stratum: min(quotas[stratum], size)
            for stratum, size in self.sizes.items()
            if quotas.get(stratum, 0) > 0
        }
        histograms, cutoffs = self._coarse, {}
        while ranks:
            bucket_exprs, needs_refinement = {}, lit(False)
            for stratum in list(ranks):
                bucket, ranks[stratum] = _find_bucket_for_rank(
                    histograms.get(stratum, []), ranks[stratum]
                )
                if ranks[stratum] == bucket.rows or bucket.low == bucket.high:
                    cutoffs[stratum] = bucket.high
                    del ranks[stratum]
                else:
                    in_bucket = self._key.between(bucket.low, bucket.high)
                    bucket_exprs[stratum] = when(
                        in_bucket, shiftright(self._key, bucket.finer_shift)
                    )
                    needs_refinement |= in_bucket
            if bucket_exprs:
                histograms = self._histograms(
                    self._frame.filter(needs_refinement), self._by_stratum(bucket_exprs)
                )
        return cutoffs

    def _by_stratum(self, values: Mapping[Hashable, Column]) -> Column:
        case_expr = lit(None)
        for stratum, value in values.items():
            case_expr = when(self._stratum.eqNullSafe(stratum), value).otherwise(
                case_expr
            )
        return case_expr

    def _histograms(
        self, rows: DataFrame, bucket_expr: Column
    ) -> dict[Hashable, list[_Bucket]]:
        keys = rows.select(
            self._stratum.alias("stratum"),
            bucket_expr.alias("bucket"),
            self._key.alias("key"),
        )
        bucket_stats = (
            keys.filter(col("bucket").isNotNull() | col("key").isNull())
            .groupBy("stratum", "bucket")
            .agg(F.min("key"), F.max("key"), F.count("*"))
        )
        histograms = defaultdict(list)
        for stratum, bucket_id, *stats in bucket_stats.take(
            MAX_STRATA * MAX_LISTED_KEYS + 1
        ):
            if bucket_id is None:
                raise ValueError("Rows are selected by their id, but some have none")
            histograms[stratum].append(_Bucket(*stats))
        if len(histograms) > MAX_STRATA:
            raise ValueError(f"Rows can be selected from at most {MAX_STRATA} strata")
        return {stratum: sorted(histogram) for stratum, histogram in histograms.items()}


def bottom_n_condition(df: DataFrame, key: Column, count: int) -> Column:
    """Return a predicate that selects the ``count`` rows with the lowest values of a unique key."""
    return KeyRanks(df, key, stratum=lit(True)).lowest({True: count})
