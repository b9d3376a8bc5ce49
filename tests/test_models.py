import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.sql.functions import col, expr, lit, when
from flowsieve.operators import classifiers
from flowsieve.operators.features import FeatureSet, build_feature_table
from flowsieve.operators.logistic import Logistic
from flowsieve.plans import models
from flowsieve.plans.deliveries_sql import CSV_FILE_STATUS
from flowsieve.plans.trends_sql import ATTACKS_PER_PERIOD
from flowsieve.sources.catalog import network_flows
from tests.helpers import (
    read_exported_text,
    collect_matrix,
    pairwise_auc,
    rows,
    sql_rows,
)


@pytest.fixture(scope="module")
def flows(spark):
    """Flows where attacks have more packets, plus noise and constant columns and missing values."""
    return spark.range(400).selectExpr(
        "id as row_id",
        "if(id % 4 = 0, 'Flood', 'Benign') as label",
        "pmod(hash(id), 60) + if(id % 4 = 0, 40, 0) as packets",
        "element_at(array(1D, 2D, double('nan'), double('inf'), null), int(id % 5) + 1) as noise",
        "7 as constant",
    )


def predict_probabilities(model, flows):
    return np.array(rows(classifiers.score(model, flows), "row_id", "probability"))[
        :, 1
    ]


@pytest.mark.parametrize("c", [1.0, 0.001])
def test_newton_solver_matches_mllib(spark, flows, c):
    mllib_estimator = LogisticRegression(
        regParam=1 / (c * 400), standardization=False, tol=1e-12
    )
    newton_model, mllib_model = (
        classifiers.fit_detector(estimator, flows)
        for estimator in (Logistic(c), mllib_estimator)
    )
    assert predict_probabilities(newton_model, flows) == pytest.approx(
        predict_probabilities(mllib_model, flows), abs=2e-3
    )
    assert classifiers.top_features(spark, newton_model) is None


def test_evaluates_mllib_classifier_on_edge_case_flows(spark, awkward_dir, tmp_path):
    classifier = LinearSVC(maxIter=3)
    report = models.train_and_evaluate(
        spark, awkward_dir, str(tmp_path), classifier, "svm"
    )
    entries = [
        line.split(",")[0]
        for line in read_exported_text(tmp_path / "svm_report").splitlines()
    ]
    assert entries == [
        "entry",
        "ATTACK",
        "BENIGN",
        "accuracy",
        "macro avg",
        "weighted avg",
    ]
    header, *matrix_rows = (
        line.split(",")
        for line in read_exported_text(tmp_path / "svm_confusion_matrix").split()
    )
    assert header == ["label", "pred_neg", "pred_pos"]
    supports = dict(rows(report, "entry", "support"))
    totals = [
        (label, int(pred_neg) + int(pred_pos))
        for label, pred_neg, pred_pos in matrix_rows
    ]
    assert totals == [(label, supports[label]) for label in ("BENIGN", "ATTACK")]
    flows = network_flows(spark, awkward_dir)
    assert dict(rows(report, "entry", "support"))["accuracy"] == math.ceil(
        flows.count() / 5
    )
    scored_df = classifiers.score(
        PipelineModel.load(str(tmp_path / "svm_model")), flows
    )
    assert set(rows(scored_df, "probability")) == {(None,)}


def test_default_classifier_meets_min_attack_f1(spark, data_dir, tmp_path):
    report = models.train_and_evaluate(spark, data_dir, str(tmp_path))
    assert dict(rows(report, "entry", "f1_score"))["ATTACK"] >= 0.8


@pytest.mark.parametrize(
    ("report", "test_rows", "least_auc", "least_recall", "least_f1"),
    [
        (models.forest_holdout_scores, 1_800, 0.92, 0.7, 0.8),
        (models.logistic_holdout_scores, 1_200, 0.88, 0.75, 0.6),
    ],
    ids=["forest", "logistic"],
)
def test_holdout_metrics_meet_thresholds(
    spark, data_dir, report, test_rows, least_auc, least_recall, least_f1
):
    scores = report(spark, data_dir).toPandas()
    assert scores.row_id.is_unique and len(scores) == 6_000
    assert ((scores.probability > 0.5) == (scores.predicted == "ATTACK")).all()
    test_set = scores[scores.split == "test"]
    actual = test_set.actual == "ATTACK"
    predicted = test_set.predicted == "ATTACK"
    assert len(test_set) == test_rows
    assert pairwise_auc(actual, test_set.probability) >= least_auc
    assert predicted[actual].mean() >= least_recall
    assert 2 * (actual & predicted).sum() / (actual.sum() + predicted.sum()) >= least_f1


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_coefficients_minimise_regularised_log_loss(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    flows = network_flows(spark, data_dir)
    examples = build_feature_table(flows, FeatureSet.of(flows))
    (_, raw_features), (_, target) = collect_matrix(examples), collect_matrix(
        examples, column="is_attack"
    )
    terms = models.logistic_coefficients(spark, data_dir).toPandas()
    assert list(terms.term) == [*FeatureSet.of(flows).names, "intercept"]

    design = np.c_[raw_features, np.ones(len(raw_features))] / terms.divisor.to_numpy()
    weights = terms.coefficient.to_numpy()
    penalty = np.r_[np.ones(78), 0]
    fitted = 1 / (1 + np.exp(-design @ weights))
    gradient = design.T @ (fitted - target) + penalty * weights
    hessian = (design.T * fitted * (1 - fitted)) @ design + np.diag(penalty)
    assert gradient @ np.linalg.solve(hessian, gradient) < 0.01
    assert (weights[:-1][~raw_features.any(axis=0)] == 0).all()


def test_top_features_are_ranked_and_exported(spark, data_dir, tmp_path):
    ranking = rows(models.forest_top_features(spark, data_dir, str(tmp_path)))
    assert {"dst_port", "fwd_seg_size_min"} <= {feature for _, feature, _ in ranking}
    assert [rank for rank, *_ in ranking] == list(range(1, 21))
    assert ranking == sorted(ranking, key=lambda row: -row[2]) and ranking[-1][2] > 0
    header, first_row, *_ = read_exported_text(tmp_path / "top_features").splitlines()
    assert header == "place,feature,importance" and first_row.startswith(
        f"1,{ranking[0][1]},"
    )


@pytest.mark.parametrize(
    ("folder", "least_accuracy"), [("data_dir", 0.8), ("awkward_dir", 0.4)]
)
def test_attack_type_classifier_meets_min_accuracy(
    spark, request, folder, least_accuracy
):
    result = models.attack_type_classifier(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    train_set = result[result.split == "train"]
    test_set = result[result.split == "test"]
    assert len(test_set) == math.ceil(3 * len(result) / 10)
    assert set(result.predicted_type) <= set(train_set.attack_type)
    assert (test_set.attack_type == test_set.predicted_type).mean() >= least_accuracy


def test_attack_type_classifier_supports_300_classes(spark):
    attacks = spark.range(600).selectExpr(
        "id as row_id",
        "id div 2 + id % 2 / 100 as size",
        "concat('TYPE ', id div 2) as label",
    )
    model = classifiers.fit_attack_type_classifier(
        attacks, NaiveBayes(modelType="gaussian")
    )
    assert all(
        label == predicted
        for label, predicted in rows(
            model.transform(attacks), "label", "predicted_type"
        )
    )
    assert classifiers.fit_attack_type_classifier(attacks).stages[1].numClasses == 300


@pytest.mark.parametrize(
    ("report", "answer", "other_label"),
    [
        (
            models.forest_holdout_scores,
            "probability",
            "if(label = 'Benign', 'Flood', 'Benign')",
        ),
        (models.attack_type_classifier, "predicted_type", "'Something else'"),
        (models.logistic_holdout_scores, "probability", "label"),
    ],
    ids=["forest", "attack types", "logistic"],
)
def test_holdout_rows_do_not_leak_into_training(
    spark, tiny_dir, tmp_path, report, answer, other_label
):
    """The logistic report stratifies its split by class, so that case changes only the features."""
    before = rows(report(spark, tiny_dir), "row_id", "split", answer)
    is_test_row = col("row_id").isin(
        [row_id for row_id, split, _ in before if split == "test"]
    )
    overrides = {
        "label": expr(other_label),
        "flow_duration": lit(10**15),
        "dst_port": lit(1),
    }
    updated_columns = {
        name: when(is_test_row, value).otherwise(col(name))
        for name, value in overrides.items()
    }
    flows = network_flows(spark, tiny_dir).withColumns(updated_columns)
    flows.write.parquet(str(tmp_path / "network_flows.parquet"))
    after = rows(
        report(spark, str(tmp_path)).where("split = 'train'"), "row_id", "split", answer
    )
    assert after == [
        pytest.approx(row, abs=1e-9) for row in before if row[1] == "train"
    ]


def test_oversampling_improves_recall(spark, data_dir):
    oversampled, baseline = (
        models.rebalancing_comparison(spark, data_dir).orderBy("variant").collect()
    )
    assert baseline.train_benign + baseline.train_attacks + baseline.test_rows == 6_000
    assert (
        oversampled.train_attacks == oversampled.train_benign == baseline.train_benign
    )
    assert oversampled.attack_recall > baseline.attack_recall
    assert min(oversampled.roc_auc, baseline.roc_auc) >= 0.88


def test_model_trained_on_earlier_days_generalises_to_last_week(spark, data_dir):
    daily_metrics = rows(models.later_days_evaluation(spark, data_dir))
    assert [row[:3] for row in daily_metrics] == [
        (day, flows, attacks)
        for grain, day, flows, attacks in sql_rows(ATTACKS_PER_PERIOD, data_dir)
        if grain == "day" and day >= date(2024, 3, 4)
    ]
    assert all(
        true_positives <= min(attacks, flagged)
        for _, _, attacks, flagged, true_positives, _ in daily_metrics
    )
    assert np.mean([auc for *_, auc in daily_metrics]) >= 0.88


def test_saved_model_scores_every_valid_file(spark, data_dir, tmp_path):
    file_summaries = rows(
        models.score_csv_with_saved_model(spark, data_dir, str(tmp_path))
    )
    statuses = sql_rows(CSV_FILE_STATUS, data_dir)
    expected = {
        path: line_count
        for path, status, _, line_count, _ in statuses
        if status == "loaded" and line_count
    }
    assert {name: flows for name, flows, *_ in file_summaries} == expected
    assert sum(correct_count for *_, correct_count in file_summaries) >= 0.86 * sum(
        expected.values()
    )
    scored_df = spark.read.parquet(str(tmp_path / "scored_flows"))
    predictions = rows(scored_df, "source_file", "flagged", "probability")
    assert Counter(name for name, *_ in predictions) == expected
