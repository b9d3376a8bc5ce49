"""Streaming jobs for detector predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flowsieve.operators import metrics
from flowsieve.operators.joins import prefilter_by_batch_keys
from flowsieve.sources.tables import Table
from flowsieve.streaming.sinks import stream_running_summary


def stream_confusion_totals(
    scores: DataFrame, flows: DataFrame, checkpoint_dir: str, target: Table
) -> DataStreamWriter:
    """Maintain running confusion matrix counts per detector, using ``flows`` as ground truth.

    Each micro-batch looks up only the flows it scored, not the whole table.
    """

    def count_outcomes(batch_df: DataFrame) -> DataFrame:
        labeled_df = metrics.join_ground_truth(
            batch_df, prefilter_by_batch_keys(flows, batch_df, "row_id")
        )
        return labeled_df.groupBy("detector_id").agg(
            *metrics.outcome_count_exprs(), F.max("scored_at").alias("last_scored")
        )

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("detector_id").agg(
            *metrics.outcome_sum_exprs(), F.max("last_scored").alias("last_scored")
        )

    return stream_running_summary(
        scores, checkpoint_dir, target, count_outcomes, merge_counts
    )
