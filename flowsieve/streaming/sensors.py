"""Streaming jobs for the live sensor feed, where duplicates can arrive arbitrarily late."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, to_date
from pyspark.sql.streaming import DataStreamWriter

from flowsieve.functions.labels import CLASSES, is_attack
from flowsieve.operators import classifiers
from flowsieve.operators.cleaning import with_class_labels
from flowsieve.operators.features import FeatureSet
from flowsieve.operators.ranking import top_n_per_group
from flowsieve.sources import sensors
from flowsieve.sources.tables import ParquetTable
from flowsieve.streaming.sinks import (
    build_foreach_batch_writer,
    deduplicate_against_stored,
)


def _filter_new_records(batch_df: DataFrame, target: ParquetTable) -> DataFrame:
    return deduplicate_against_stored(
        batch_df, target.read_as(batch_df.select("record_id").schema), "record_id"
    )


def ingest(
    records: DataFrame, checkpoint_dir: str, target: ParquetTable
) -> DataStreamWriter:
    """Append deduplicated records with parsed timestamps and class labels, keeping raw values."""
    raw_columns = {"raw_timestamp": col("timestamp"), "raw_label": col("label")}

    def write_batch(batch_df: DataFrame, _: int) -> None:
        flows = sensors.as_flows(
            _filter_new_records(batch_df, target).withColumns(raw_columns)
        )
        target.append(with_class_labels(flows))

    return build_foreach_batch_writer(records, checkpoint_dir, write_batch)


def stream_top_attacked_ports(
    records: DataFrame, checkpoint_dir: str, path: str
) -> DataStreamWriter:
    """Maintain each day's 15 most attacked ports in a date-partitioned table at ``path``.

    Only the dates present in a micro-batch are recomputed and overwritten.
    """
    spark = records.sparkSession
    attacks_table = ParquetTable(
        spark, f"{checkpoint_dir}/attacks", partition_by="sent_date"
    )
    top_ports_table = ParquetTable(spark, path, partition_by="sent_date")
    attacks = records.filter(is_attack() & col("destination_port").isNotNull()).select(
        "record_id", "destination_port", to_date("sent_at").alias("sent_date")
    )

    def update_top_ports(batch_df: DataFrame, _: int) -> None:
        dates = [date for (date,) in batch_df.select("sent_date").distinct().collect()]

        def read_affected_partitions() -> DataFrame:
            return attacks_table.read_as(batch_df.schema).filter(
                col("sent_date").isin(dates)
            )

        attacks_table.append(
            deduplicate_against_stored(
                batch_df, read_affected_partitions(), "record_id"
            )
        )
        counts = (
            read_affected_partitions()
            .groupBy("sent_date", "destination_port")
            .agg(count("*").alias("attacks"))
        )
        top_ports = top_n_per_group(
            counts, ["sent_date"], [desc("attacks"), "destination_port"]
        )
        top_ports_table.replace_partitions(top_ports)

    return build_foreach_batch_writer(attacks, checkpoint_dir, update_top_ports)


def train_sensor_model(flows: DataFrame, model_path: str) -> None:
    """Train a random forest on the sensor features and save it to a new directory."""
    features = FeatureSet.named(sensors.SENSOR_FEATURES)
    model = classifiers.fit_detector(classifiers.screening_forest(), flows, features)
    model.save(model_path)


def stream_alerts(
    records: DataFrame, model_path: str, checkpoint_dir: str, target: ParquetTable
) -> DataStreamWriter:
    """Score deduplicated records with a saved model and append them with an ``alert`` flag."""
    model = PipelineModel.load(model_path)

    def score_batch(batch_df: DataFrame, _: int) -> None:
        target.append(
            classifiers.score(model, _filter_new_records(batch_df, target)).select(
                "record_id",
                "sensor",
                "sent_at",
                "src_ip",
                "dst_ip",
                CLASSES.of_label().alias("actual"),
                "probability",
                col("flagged").alias("alert"),
            )
        )

    return build_foreach_batch_writer(records, checkpoint_dir, score_batch)
