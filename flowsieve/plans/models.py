"""Jobs that train and evaluate attack classifiers."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, to_date
from pyspark.sql.types import StructType

from flowsieve.functions.labels import CLASSES, ClassNames, attack_type, is_attack
from flowsieve.operators import classifiers, metrics
from flowsieve.operators.cleaning import drop_null_timestamps, union_with_source
from flowsieve.operators.features import FeatureSet, build_feature_table, fit_scaling
from flowsieve.operators.forest import Forest
from flowsieve.operators.logistic import Logistic
from flowsieve.operators.oversampling import balance_classes
from flowsieve.operators.sampling import (
    get_test_rows,
    random_split,
    stratified_split,
    get_training_rows,
)
from flowsieve.runtime import (
    run_in_parallel,
    materialize,
    resolve_output_dir,
    create_local_dataframe,
)
from flowsieve.sources import csv_flows, exports
from flowsieve.sources.catalog import csv_archive, network_flows
from flowsieve.sources.csv_delivery import CsvDelivery
from flowsieve.sources.tables import ParquetTable, Table

BASIC_TREES = 100
FULL_TREES = 200
HOLDOUT_DAYS = 7


def score_test_set(model: PipelineModel, split_df: DataFrame) -> DataFrame:
    """Score the test set, materializing the result so the model is not shipped to later tasks."""
    scored = classifiers.score(model, get_test_rows(split_df))
    return materialize(scored.select("row_id", "is_attack", "flagged", "probability"))


class Evaluation(NamedTuple):
    """A model's scores from ``score_test_set`` and its classification report."""

    scores: DataFrame
    report: DataFrame


def write_confusion_matrix(counts: DataFrame, path: str, classes: ClassNames) -> None:
    """Write the result of ``count_outcomes`` as a labelled 2x2 confusion matrix, benign first."""
    table = metrics.confusion_table(counts, classes)
    exports.write_report(table, path, [col("label") == classes.attack])


def evaluate_and_save(
    model: PipelineModel,
    name: str,
    split_df: DataFrame,
    out_dir: str,
    classes: ClassNames = CLASSES,
) -> Evaluation:
    """Write ``<name>_model``, ``<name>_report`` and ``<name>_confusion_matrix``."""

    def evaluate() -> Evaluation:
        scores = score_test_set(model, split_df)
        report = metrics.classification_report(metrics.count_outcomes(scores), classes)
        exports.write_report(report, f"{out_dir}/{name}_report")
        write_confusion_matrix(
            metrics.count_outcomes(scores),
            f"{out_dir}/{name}_confusion_matrix",
            classes,
        )
        return Evaluation(scores, report)

    def save() -> None:
        model.write().overwrite().save(f"{out_dir}/{name}_model")

    return run_in_parallel(split_df.sparkSession, [evaluate, save])[0]


def score_delivery(
    model: PipelineModel, delivery: CsvDelivery, schema: StructType, target: Table
) -> DataFrame:
    """Score the valid files of a delivery, read with ``schema``, and overwrite ``target``.

    Returns per-file counts of flows, attacks, flagged flows and predictions that match the labels.
    """
    target.replace(classifiers.score(model, csv_flows.check(delivery, schema).flows))
    return (
        target.read()
        .groupBy("source_file")
        .agg(
            count("*").alias("flows"),
            count_if("is_attack").alias("attacks"),
            count_if("flagged").alias("flagged"),
            count_if(col("flagged") == col("is_attack")).alias("agreeing"),
        )
    )


def _get_predictions(model: PipelineModel, split_df: DataFrame) -> DataFrame:
    return classifiers.score(model, split_df).select(
        "row_id",
        "split",
        CLASSES.name(col("is_attack")).alias("actual"),
        CLASSES.name(col("flagged")).alias("predicted"),
        "probability",
    )


def forest_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every flow with a forest of 100 unpruned trees trained on a random 70% split."""
    split_df = random_split(network_flows(spark, data_dir))
    return _get_predictions(
        classifiers.fit_detector(Forest(BASIC_TREES), get_training_rows(split_df)),
        split_df,
    )


def logistic_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every flow with a logistic regression trained on a scaled, oversampled 80% split."""
    split_df = stratified_split(network_flows(spark, data_dir))
    scaling = fit_scaling(get_training_rows(split_df))
    balanced_df = balance_classes(
        build_feature_table(get_training_rows(split_df), scaling)
    )
    return _get_predictions(classifiers.fit(Logistic(), balanced_df, scaling), split_df)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in attack log-odds per standard deviation of each feature."""
    flows = network_flows(spark, data_dir)
    scaling = FeatureSet.of(flows).scaled_to(flows)
    model = classifiers.fit_detector(Logistic(), flows, scaling).stages[-1]
    terms = [
        *zip(scaling.names, scaling.divisors, model.getOrDefault("coefficients")),
        ("intercept", 1.0, model.getOrDefault("intercept")),
    ]
    return create_local_dataframe(
        spark, terms, "term string, divisor double, coefficient double"
    )


def forest_top_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the 20 most important features of a 200-tree random forest and write them as CSV."""
    model = classifiers.fit_detector(Forest(FULL_TREES), network_flows(spark, data_dir))
    ranking = classifiers.top_features(spark, model)
    exports.write_report(
        ranking, f"{resolve_output_dir(spark, out_dir)}/top_features", ["place"]
    )
    return ranking


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    classifier: Estimator | None = None,
    name: str = "detector",
) -> DataFrame:
    """Train, save and evaluate any MLlib classifier, by default a small random forest."""
    split_df = stratified_split(network_flows(spark, data_dir))
    classifier = classifier or classifiers.screening_forest()
    model = classifiers.fit_detector(classifier, get_training_rows(split_df))
    return evaluate_and_save(
        model, name, split_df, resolve_output_dir(spark, out_dir)
    ).report


def attack_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the type of every attack with a forest trained on a random 70% of the attacks."""
    split_df = random_split(network_flows(spark, data_dir).filter(is_attack()))
    predictions = classifiers.fit_attack_type_classifier(
        get_training_rows(split_df)
    ).transform(split_df)
    return predictions.select(
        "row_id", attack_type().alias("attack_type"), "split", "predicted_type"
    )


def rebalancing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test metrics for the same logistic regression with and without oversampling."""
    split_df = stratified_split(network_flows(spark, data_dir))
    scaling = fit_scaling(get_training_rows(split_df))
    baseline_df = build_feature_table(get_training_rows(split_df), scaling)

    def fit_and_evaluate(train_df: DataFrame) -> DataFrame:
        attack_count, row_count = train_df.agg(F.sum("is_attack"), count("*")).first()
        scores = score_test_set(
            classifiers.fit(Logistic(), train_df, scaling), split_df
        )
        return metrics.compute_quality_metrics(scores).select(
            lit(row_count - attack_count).cast("bigint").alias("train_benign"),
            lit(attack_count).cast("bigint").alias("train_attacks"),
            col("scores").alias("test_rows"),
            "attack_precision",
            "attack_recall",
            "attack_f1",
            "roc_auc",
        )

    variants = {
        "plain": lambda: fit_and_evaluate(baseline_df),
        "oversampled": lambda: fit_and_evaluate(
            materialize(balance_classes(baseline_df))
        ),
    }
    results = run_in_parallel(spark, list(variants.values()))
    return union_with_source(dict(zip(variants, results)), "variant")


def later_days_evaluation(
    spark: SparkSession, data_dir: str, days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Hold out the last ``days`` days, train on earlier flows and return daily holdout metrics."""
    flows = drop_null_timestamps(network_flows(spark, data_dir))
    (last_day,) = flows.agg(to_date(F.max("timestamp"))).first()
    if last_day is None:
        raise ValueError("There are no dated flows to train on")
    is_holdout = col("timestamp") >= lit(last_day - timedelta(days - 1)).cast(
        "timestamp_ntz"
    )
    model = classifiers.fit_detector(
        classifiers.screening_forest(), flows.filter(~is_holdout)
    )
    scores = classifiers.score(model, flows.filter(is_holdout))
    daily_metrics = metrics.compute_quality_metrics(
        scores.withColumn("flow_date", to_date("timestamp")), ["flow_date"]
    )
    return daily_metrics.select(
        "flow_date",
        col("scores").alias("flows"),
        col("attack_scores").alias("attacks"),
        "flagged",
        col("true_positives").alias("caught"),
        "roc_auc",
    )


def score_csv_with_saved_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on the stored flows, save the model, then reload it to score the archived CSV files."""
    out_dir = resolve_output_dir(spark, out_dir)
    flows = network_flows(spark, data_dir)
    model = classifiers.fit_detector(classifiers.screening_forest(), flows)
    model.write().overwrite().save(f"{out_dir}/detector_model")
    return score_delivery(
        PipelineModel.load(f"{out_dir}/detector_model"),
        csv_archive(spark, data_dir),
        flows.drop("row_id").schema,
        ParquetTable(spark, f"{out_dir}/scored_flows"),
    )
