"""Evaluation reports for external detectors, based on their logged predictions for stored flows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_date

from flowsieve.functions.labels import CLASSES
from flowsieve.operators import metrics
from flowsieve.operators.cleaning import drop_null_timestamps
from flowsieve.runtime import resolve_output_dir
from flowsieve.sources import catalog, exports

_DETECTOR_KEYS = ["detector_id"]


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.join_ground_truth(
        catalog.detector_scores(spark, data_dir), catalog.network_flows(spark, data_dir)
    )


def _compute_detector_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    quality_metrics = metrics.compute_quality_metrics(
        _load_labelled_scores(spark, data_dir), _DETECTOR_KEYS
    )
    return quality_metrics.join(catalog.detectors(spark, data_dir), "detector_id")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each detector's predictions by actual and predicted class."""
    return metrics.confusion_matrix(
        metrics.count_outcomes(_load_labelled_scores(spark, data_dir), _DETECTOR_KEYS)
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's precision, recall and F1 per class, with accuracy and averages."""
    return metrics.classification_report(
        metrics.count_outcomes(_load_labelled_scores(spark, data_dir), _DETECTOR_KEYS)
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's exact ROC AUC."""
    quality_metrics = metrics.compute_quality_metrics(
        _load_labelled_scores(spark, data_dir), _DETECTOR_KEYS
    )
    return quality_metrics.select(
        "detector_id", "attack_scores", "benign_scores", "roc_auc"
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each detector's ROC AUC from a fixed-size summary of its scores."""
    return metrics.approx_roc_auc(
        _load_labelled_scores(spark, data_dir), _DETECTOR_KEYS
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's true and false positives at every threshold, for alert tuning."""
    return metrics.roc_curve(_load_labelled_scores(spark, data_dir), _DETECTOR_KEYS)


def recall_by_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's recall per attack type to show which types it misses."""
    return metrics.recall_by_attack_type(
        _load_labelled_scores(spark, data_dir), _DETECTOR_KEYS
    )


def detector_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's F1 and AUC per flow date to monitor model degradation."""
    keys = ["detector_id", "flow_date"]
    scores = drop_null_timestamps(_load_labelled_scores(spark, data_dir)).withColumn(
        "flow_date", to_date("timestamp")
    )
    daily_metrics = metrics.compute_quality_metrics(scores, keys)
    return daily_metrics.select(
        *keys, "scores", "attack_scores", "attack_f1", "roc_auc"
    )


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model in each trial by AUC, falling back to F1 for models with no AUC."""
    best_models = metrics.select_best_models(
        _compute_detector_metrics(spark, data_dir), ["trial"], "detector_id"
    )
    return best_models.select(
        "trial", "detector_id", "model_name", "roc_auc", "attack_f1", "merit"
    )


def export_metrics_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each trial's classification reports and AUC as nested JSON, and read back key metrics."""
    path = f"{resolve_output_dir(spark, out_dir)}/metrics"
    nesting_keys = ["trial", "model_name"]
    model_metrics = _compute_detector_metrics(spark, data_dir).select(
        *nesting_keys, "roc_auc", *metrics.OUTCOMES
    )
    exports.write_metrics_json(
        metrics.classification_report(model_metrics), path, nesting_keys
    )
    report = col("classification_report")
    return exports.read_metrics_json(spark, path, nesting_keys).select(
        *nesting_keys,
        "roc_auc",
        report["accuracy"]["f1_score"].alias("accuracy"),
        coalesce(report[CLASSES.attack]["f1_score"], lit(0.0)).alias("attack_f1"),
        report["macro avg"]["f1_score"].alias("macro_f1"),
        report["weighted avg"]["f1_score"].alias("weighted_f1"),
        report["accuracy"]["support"].alias("support"),
    )
