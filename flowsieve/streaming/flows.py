"""Streaming jobs for incoming flows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from flowsieve.functions.draws import DEFAULT_SEED
from flowsieve.operators.cleaning import with_class_labels
from flowsieve.operators.sampling import capped_sample
from flowsieve.operators.series import count_by_period
from flowsieve.sources.tables import Table
from flowsieve.streaming.sinks import build_foreach_batch_writer, stream_running_summary

FLOWS_PER_CLASS = 1_000


def stream_hourly_counts(
    flows: DataFrame, checkpoint_dir: str, target: Table
) -> DataStreamWriter:
    """Maintain running flow and attack counts per ``hour_start``.

    There is no watermark because files can arrive days late and must still be counted. The state
    holds two counters per hour, under 9,000 rows a year regardless of volume.
    """
    counts = count_by_period(flows).withColumnRenamed("period", "hour_start")
    writer = build_foreach_batch_writer(
        counts, checkpoint_dir, lambda df, _: target.replace(df)
    )
    return writer.outputMode("complete")


def stream_class_sample(
    flows: DataFrame,
    checkpoint_dir: str,
    target: Table,
    size: int = FLOWS_PER_CLASS,
    seed: int = DEFAULT_SEED,
) -> DataStreamWriter:
    """Maintain a uniform sample of up to ``size`` flows per class.

    The result matches running ``capped_sample`` on all flows received so far, so it is independent
    of arrival order and micro-batch boundaries.
    """
    return stream_running_summary(
        flows,
        checkpoint_dir,
        target,
        contribution=with_class_labels,
        condense=lambda candidates: capped_sample(candidates, col("label"), size, seed),
    )
