"""Time series of flow and attack counts.

A series is a table of (keys..., ``period``, ``flows``, ``attacks``). Flows are aggregated first, so
downstream window partitions hold at most one row per period, however many flows a key has.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    hour,
    isnull,
    lag,
    lead,
    least,
    lit,
    min_by,
    sequence,
    sqrt,
    struct,
    to_date,
    when,
    window,
)

from flowsieve.functions.draws import DEFAULT_SEED, random_fraction
from flowsieve.functions.labels import attack_type, is_attack
from flowsieve.functions.numbers import population_stddev
from flowsieve.functions.timestamps import (
    SECONDS_PER_DAY,
    hours_between,
    period_length,
    period_start,
    width_seconds,
)
from flowsieve.operators.cleaning import drop_null_timestamps, union_by_name
from flowsieve.runtime import materialize

# Minimum length of an hourly series for a seasonal forecast: two daily cycles.
MIN_FORECAST_PERIODS = 48
# A day is a spike if its attack count exceeds this multiple of the median.
SPIKE_FACTOR = 2.0

_COUNT_COLUMNS = ("flows", "attacks")
_PERIODS_PER_CHUNK = 1_024


def _with_period(flows: DataFrame, grain: str) -> DataFrame:
    """Drop null timestamps and add ``period``, using a faster tumbling window if ``grain`` divides a day."""
    flows = drop_null_timestamps(flows)
    seconds = width_seconds(grain)
    if seconds and SECONDS_PER_DAY % seconds == 0:
        return flows.withColumn(
            "period", window("timestamp", f"{seconds} seconds").start
        )
    first_day = flows.select(to_date(F.min("timestamp"))).scalar()
    return flows.withColumn("period", period_start("timestamp", grain, first_day))


def count_by_period(
    flows: DataFrame, grain: str = "hour", keys: Sequence[str] = ()
) -> DataFrame:
    """Count flows and attacks per key and period, omitting empty periods.

    ``grain`` is ``week``, ``month`` or a fixed width such as ``hour`` or ``50 minutes``. Fixed-width
    periods are contiguous and aligned to the midnight before the earliest flow.
    """
    return (
        _with_period(flows, grain)
        .groupBy(*keys, "period")
        .agg(count("*").alias("flows"), count_if(is_attack()).alias("attacks"))
    )


def filter_time_range(
    flows: DataFrame, since: str | None = None, before: str | None = None
) -> DataFrame:
    """Filter flows by optional ISO time bounds. One outlier date can extend a series by decades."""
    timestamp = col("timestamp")
    if since is not None:
        flows = flows.filter(timestamp >= lit(since).cast("timestamp_ntz"))
    return (
        flows
        if before is None
        else flows.filter(timestamp < lit(before).cast("timestamp_ntz"))
    )


def _fill_single_series(counts: DataFrame, grain: str) -> DataFrame:
    """Zero-fill a single series, generating the calendar in chunks to limit the array size per row."""
    step, start = period_length(grain), col("start")
    span = counts.agg(F.min("period").alias("first"), F.max("period").alias("last"))
    chunks = span.withColumn(
        "start", explode(sequence("first", "last", step * _PERIODS_PER_CHUNK))
    )
    periods = sequence(
        start, least(start + step * (_PERIODS_PER_CHUNK - 1), "last"), step
    )
    calendar = chunks.select(explode(periods).alias("period"))
    return calendar.join(counts, "period", "left").fillna(0, subset=_COUNT_COLUMNS)


def _fill_keyed_series(
    counts: DataFrame, grain: str, keys: Sequence[str], span: DataFrame
):
    """Zero-fill each key's series. Each row emits the gap after it, so filled rows need no shuffle."""
    step = period_length(grain)
    observed_period = col("counted")
    key_window = Window.partitionBy(*keys).orderBy(observed_period)
    first_period = span.select(F.min("period")).scalar()
    last_period = span.select(F.max("period")).scalar()
    with_neighbors = counts.withColumnRenamed("period", "counted").withColumns(
        {
            "previous": lag(observed_period).over(key_window),
            "next": lead(observed_period).over(key_window),
        }
    )
    periods = sequence(
        when(isnull("previous"), first_period).otherwise(observed_period),
        coalesce(col("next") - step, last_period),
        step,
    )
    return with_neighbors.withColumn("period", explode(periods)).select(
        *keys,
        "period",
        *(
            when(col("period") == observed_period, col(name)).otherwise(0).alias(name)
            for name in _COUNT_COLUMNS
        ),
    )


def fill_gaps(
    counts: DataFrame,
    grain: str = "hour",
    keys: Sequence[str] = (),
    attacked_only: bool = False,
) -> DataFrame:
    """Fill missing periods with zeros so that every series covers the global time range.

    ``attacked_only`` drops keys with no attacks; their flows still contribute to the time range.
    ``counts`` is read more than once and should be materialized.
    """
    if not keys:
        return _fill_single_series(counts, grain)
    filtered_counts = counts
    if attacked_only:
        has_attacks = F.max("attacks").over(Window.partitionBy(*keys)) > 0
        filtered_counts = counts.withColumn("attacked", has_attacks).filter("attacked")
    return _fill_keyed_series(filtered_counts, grain, keys, span=counts)


def attack_series(
    flows: DataFrame,
    grain: str = "hour",
    keys: Sequence[str] = (),
    attacked_only: bool = False,
) -> DataFrame:
    """Build gap-filled series from the earliest to the latest flow of either class, in one scan."""
    return fill_gaps(
        materialize(count_by_period(flows, grain, keys)), grain, keys, attacked_only
    )


def series_by_attack_type(flows: DataFrame, grain: str = "hour") -> DataFrame:
    """Build one gap-filled series per ``attack_type``."""
    with_attack_type = flows.withColumn("attack_type", attack_type())
    return attack_series(with_attack_type, grain, ["attack_type"], attacked_only=True)


def series_by_host(flows: DataFrame, grain: str = "hour") -> DataFrame:
    """Build one gap-filled series per attacked ``dst_ip``."""
    series = attack_series(flows, grain, ["dst_ip"], attacked_only=True)
    return series.filter(col("dst_ip").isNotNull())


def downsample_counts(
    counts: DataFrame, grain: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Roll up period counts to a coarser grain."""
    first_day = counts.select(to_date(F.min("period"))).scalar()
    rebucketed = counts.withColumn("period", period_start("period", grain, first_day))
    return rebucketed.groupBy(*keys, "period").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def series_per_width(flows: DataFrame, widths_minutes: Sequence[int]) -> DataFrame:
    """Build a gap-filled series per ``width_minutes`` from one aggregation at their common divisor."""
    base_counts = materialize(
        count_by_period(
            flows, f"{math.gcd(SECONDS_PER_DAY // 60, *widths_minutes)} minutes"
        )
    )

    def resample(width: int) -> DataFrame:
        grain = f"{width} minutes"
        return fill_gaps(downsample_counts(base_counts, grain), grain).withColumn(
            "width_minutes", lit(width)
        )

    return union_by_name([resample(width) for width in widths_minutes])


def calendar_series(
    flows: DataFrame, grains: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Build gap-filled series at several calendar grains from one daily aggregation."""
    daily_counts = materialize(count_by_period(flows, "day"))
    daily_series = fill_gaps(daily_counts, "day")
    period_by_grain = create_map(
        *(
            part
            for grain in grains
            for part in (lit(grain), period_start("period", grain))
        )
    )
    return (
        daily_series.select(
            explode(period_by_grain).alias("grain", "period"), *_COUNT_COLUMNS
        )
        .groupBy("grain", "period")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )


def compute_daily_seasonality(
    hourly_series: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute attack statistics by hour of day from gap-filled hourly series."""
    return hourly_series.groupBy(*keys, hour("period").alias("hour_of_day")).agg(
        count("*").alias("hour_count"),
        avg("attacks").alias("mean_attacks"),
        population_stddev(col("attacks")).alias("std_attacks"),
        F.max("attacks").alias("max_attacks"),
    )


def find_spike_days(
    flows: DataFrame, keys: Sequence[str], factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Find days when a key's attacks exceed ``factor`` times its daily median, with their peak hour.

    Days without attacks count as zeros in the median. Peak ties resolve to the earliest hour.
    """
    hourly_counts = materialize(count_by_period(flows, "hour", keys))
    daily_series = fill_gaps(
        downsample_counts(hourly_counts, "day", keys), "day", keys, attacked_only=True
    )
    medians = daily_series.groupBy(*keys).agg(
        F.median("attacks").alias("median_attacks")
    )
    peaks = hourly_counts.groupBy(*keys, to_date("period").alias("flow_date")).agg(
        F.sum("attacks").alias("attacks"),
        min_by("period", struct(-col("attacks"), "period")).alias("peak_hour"),
        F.max("attacks").alias("peak_attacks"),
    )
    median = F.max("median_attacks").over(Window.partitionBy(*keys))
    return (
        union_by_name([peaks, medians])
        .withColumn("median_attacks", median)
        .filter(col("attacks") > factor * col("median_attacks"))
        .select(
            *keys, "flow_date", "attacks", "median_attacks", "peak_hour", "peak_attacks"
        )
    )


def series_lengths(
    flows: DataFrame, keys: Sequence[str], min_hours: int = MIN_FORECAST_PERIODS
) -> DataFrame:
    """Return each attacked key's own hourly time range and whether it is long enough to forecast."""
    hour_count = hours_between(F.min("period"), F.max("period")) + 1
    return (
        count_by_period(flows, "hour", keys)
        .groupBy(*keys)
        .agg(
            F.min("period").alias("first_hour"),
            F.max("period").alias("last_hour"),
            hour_count.alias("hour_count"),
            count_if(col("attacks") > 0).alias("attack_hours"),
            F.sum("attacks").alias("attacks"),
            (hour_count >= min_hours).alias("forecastable"),
        )
        .filter(col("attacks") > 0)
    )


def estimate_daily_attacks(
    flows: DataFrame, sampling_factor: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate daily attacks from a Bernoulli sample with probability ``1 / sampling_factor``.

    The date range comes from the full dataset, so a day with no sampled flows is reported as zero.
    """
    is_sampled = random_fraction("row_id", "daily estimate", seed) < 1 / sampling_factor
    counts = (
        _with_period(flows, "day")
        .groupBy("period")
        .agg(
            count_if(is_sampled).alias("flows"),
            count_if(is_sampled & is_attack()).alias("attacks"),
        )
    )
    sampled_attacks = col("attacks")
    return fill_gaps(materialize(counts), "day").select(
        to_date("period").alias("flow_date"),
        sampled_attacks.alias("sampled_attacks"),
        (sampled_attacks * sampling_factor).alias("estimated_attacks"),
        sqrt(sampled_attacks * sampling_factor * (sampling_factor - 1)).alias(
            "std_error"
        ),
    )
