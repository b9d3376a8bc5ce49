"""Tests for the subword classifier, evaluated on held-out data."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from flowsieve.llm import quality, queries
from flowsieve.llm.quality import (
    TrainingConfig,
    fit_classifier,
    fit_classifiers,
    score_with_classifiers,
)
from flowsieve.runtime import create_local_dataframe
from tests.helpers import pairwise_auc, rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    with_clashing_columns,
)

FAST_TRAINING = TrainingConfig(steps=2_000)
# Every third text is synthetic junk whose words share a suffix, so only subword features detect it.
TABLE = [
    (i, random_text(i, 30, 10**9).replace(" ", "zq " if i % 3 == 0 else " "))
    for i in range(300)
]


def make_labels(spark, records):
    return create_local_dataframe(spark, records, "doc_id long, quality int")


@pytest.fixture(scope="module")
def labels(spark):
    return make_labels(spark, [(i, int(i % 3 > 0)) for i in range(200)])


@pytest.fixture(scope="module")
def classifier(spark, labels):
    return fit_classifier(make_documents(spark, TABLE), labels, training=FAST_TRAINING)


def test_subwords_generalize_to_unseen_words(spark, classifier):
    scores = rows(
        make_documents(spark, TABLE[200:]).select("doc_id", classifier.score())
    )
    assert all((score >= 0.7) == (doc_id % 3 > 0) for doc_id, score in scores)


def test_learns_rare_keywords_regardless_of_case_and_punctuation(spark):
    def make_row(doc_id, format_marker):
        # Every fifth text contains made-up insults, at a rate of one word in a hundred.
        marker = format_marker(("grumblewort", "snarfle", "blatherskite")[doc_id % 3])
        parts = (random_text(3 * doc_id + part, 66) for part in range(3))
        return doc_id, (" " if doc_id % 5 else f" {marker} ").join(parts)

    train_rows = [make_row(i, str) for i in range(400)]
    test_rows = [
        make_row(i, lambda word: f"**{word.upper()}**") for i in range(400, 500)
    ]
    train_labels = make_labels(spark, [(i, int(i % 5 == 0)) for i, _ in train_rows])
    model = fit_classifier(
        make_documents(spark, train_rows), train_labels, training=FAST_TRAINING
    )
    scores = rows(make_documents(spark, test_rows).select("doc_id", model.score()))
    assert all((score >= 0.5) == (doc_id % 5 == 0) for doc_id, score in scores)


def test_joint_scores_match_individual_scores_including_single_class_model(
    spark, classifier
):
    docs = make_documents(spark, TABLE)
    negative_model = fit_classifier(
        docs, make_labels(spark, [(i, 0) for i in range(50)]), training=FAST_TRAINING
    )
    scores = score_with_classifiers({"good": classifier, "never": negative_model})
    joint_rows = rows(docs.select("doc_id", scores["good"], scores["never"]))
    assert joint_rows == rows(
        docs.select("doc_id", classifier.score(), negative_model.score().alias("n"))
    )
    assert all(score < 0.5 for *_, score in joint_rows)
    filtered_df = docs.repartition(2).filter(
        (scores["good"] > 0.5) & (scores["never"] < 0.5)
    )
    assert corpus.physical_plan(filtered_df).count("probabilities(") == 1


def test_each_label_column_trains_on_its_valid_rows_of_shared_sample(spark):
    records = [
        (i, *((int(i % 3 > 0), None) if i % 2 else (7, int(i % 3 == 0))))
        for i in range(200)
    ]
    labels = create_local_dataframe(spark, records, "doc_id long, good int, junk int")
    labels = labels.withColumn("unset", lit(None))
    label_cols = ["good", "junk", "unset"]
    scores = score_with_classifiers(
        fit_classifiers(make_documents(spark, TABLE), labels, label_cols, FAST_TRAINING)
    )
    actual = rows(
        make_documents(spark, TABLE[200:]).select(
            "doc_id", *(scores[name] for name in label_cols)
        )
    )
    assert all(
        (good > 0.5) == (junk < 0.5) == (i % 3 > 0) for i, good, junk, _ in actual
    )
    assert {unset for *_, unset in actual} == {0.5}


def test_training_ignores_partitioning_duplicates_and_invalid_labels(
    spark, labels, classifier
):
    ignored_labels = make_labels(
        spark, [(None, 1), (250, None), (251, 7), (9_999, 0), (1, 1)]
    )
    docs = with_clashing_columns(
        make_documents(spark, TABLE[::-1] + TABLE[:9])
    ).repartition(3)
    retrained = fit_classifier(
        docs,
        with_clashing_columns(labels.union(ignored_labels)),
        training=FAST_TRAINING,
    )
    assert np.array_equal(retrained.embeddings, classifier.embeddings)


def test_training_sample_respects_row_and_byte_limits(spark, labels):
    docs = make_documents(spark, TABLE)
    label_cols = ["quality"]
    assert (
        len(
            quality._sample_training_data(
                docs, labels, label_cols, TrainingConfig(max_examples=10)
            )
        )
        == 10
    )
    texts = quality._sample_training_data(
        docs, labels, label_cols, TrainingConfig(max_bytes=2_000)
    )["text"].to_pylist()
    assert 2_000 <= len("".join(texts).encode()) < 2_400


def test_report_is_accurate_without_label_leakage(spark, data_dir, tmp_path):
    report_rows = rows(queries.quality_scores(spark, data_dir))
    assert all(
        held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        for i, held_out, *_ in report_rows
    )
    true_labels = dict(corpus.read_table_rows(data_dir, "labels", "doc_id", "quality"))
    test_rows = [
        (true_labels[i], score, predicted)
        for i, held_out, score, predicted in report_rows
        if held_out and i in true_labels
    ]
    actual, scores, predicted = map(np.array, zip(*test_rows))
    assert (actual == predicted).mean() >= 0.97
    assert pairwise_auc(actual, scores) >= 0.98

    flipped = when(queries.is_held_out(4), 1 - col("quality")).otherwise(col("quality"))
    labels = queries.read_table(spark, data_dir, "labels").withColumn(
        "quality", flipped
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert rows(queries.quality_scores(spark, str(tmp_path))) == report_rows


def test_edge_case_rows_are_scored_independently(spark, classifier):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    scored_rows = rows(docs.coalesce(1).select("text", classifier.score()))
    assert scored_rows == rows(docs.repartition(11).select("text", classifier.score()))
    assert all(
        0 <= score <= 1 and (corpus.words_of(text) or score == 0.5)
        for text, score in scored_rows
    )


def test_empty_training_set_gives_neutral_scores(spark, labels):
    untrained_model = fit_classifier(make_documents(spark, []), labels)
    assert rows(make_documents(spark, TABLE[:2]).select(untrained_model.score())) == [
        (0.5,),
        (0.5,),
    ]
