"""Tests for the n-gram backoff automaton against a recursive reference implementation."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from flowsieve.llm import queries
from flowsieve.llm.language_model import NgramModel, score_documents
from tests.helpers import rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    with_clashing_columns,
    words_of,
)

END_TOKEN = " "


def brute_force_scores(table, is_training_doc, model):
    def extract_ngrams(text):
        tokens = (END_TOKEN, *words_of(text, lower=True), END_TOKEN)
        return [
            tokens[max(end - model.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    train_ngrams = [
        ngram
        for doc_id, text, *_ in table
        if is_training_doc(doc_id)
        for ngram in extract_ngrams(text)
    ]
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    context_counts = Counter(
        ngram[start:-1] for ngram in train_ngrams for start in range(len(ngram))
    )
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (len(train_ngrams) + vocab_size + 1)
        prior = model.prior_strength
        return (counts[ngram] + prior * probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + prior
        )

    for doc_id, text, *_ in table:
        doc_ngrams = extract_ngrams(text)
        num_known = sum(counts[ngram[-1:]] > 0 for ngram in doc_ngrams)
        base_score = sum(math.log10(probability(ngram[-1:])) for ngram in doc_ngrams)
        score = sum(math.log10(probability(ngram)) for ngram in doc_ngrams)
        yield doc_id, len(doc_ngrams), num_known, len(train_ngrams), base_score, score


def assert_scores(actual, expected):
    actual = rows(
        actual, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
    expected = sorted(
        expected, key=lambda row: (row[0] is not None, row[0] or 0, row[1])
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4:] for row in actual] == [
        pytest.approx(row[4:], rel=1e-9) for row in expected
    ]


@pytest.mark.parametrize(
    "model",
    [
        NgramModel(order=2, prior_strength=1),
        NgramModel(order=3, prior_strength=5, block_bytes=3_000),
        NgramModel(order=5, prior_strength=2, block_bytes=2_000, fan_out=3),
    ],
    ids=["one block", "many shards", "relayed"],
)
def test_scores_match_brute_force(spark, model):
    table = [(i, random_text(i % 70, i % 70 * 2, vocabulary=12 + i)) for i in range(90)]
    scores_df = score_documents(
        make_documents(spark, table), col("doc_id") % 3 > 0, model
    )
    assert_scores(scores_df, brute_force_scores(table, lambda i: i % 3 > 0, model))


def test_scores_query_matches_brute_force_and_beats_unigram_on_held_out_docs(
    spark, data_dir
):
    def is_training_doc(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 != 2

    scores_df = queries.language_model_scores(spark, data_dir)
    table = corpus.read_table_rows(data_dir, "documents", "doc_id", "text")
    assert_scores(scores_df, brute_force_scores(table, is_training_doc, NgramModel()))
    held_out = rows(scores_df.filter("held_out"), "doc_id", "score", "base_score")
    assert [row[0] for row in held_out] == sorted(
        i for i, _ in table if not is_training_doc(i)
    )
    assert sum(score > base_score for _, score, base_score in held_out) > 0.8 * len(
        held_out
    )


def test_handles_edge_case_rows(spark):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    expected = brute_force_scores(
        EDGE_CASE_ROWS, lambda i: i is not None and i > 1, NgramModel()
    )
    assert_scores(score_documents(docs, col("doc_id") > 1), expected)


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_df = score_documents(make_documents(spark, [(1, "a b")]), lit(False))
    assert rows(untrained_df) == [(1, False, 3, 0, 0, 0.0, 0.0)]
    assert rows(score_documents(make_documents(spark, []), lit(True))) == []
