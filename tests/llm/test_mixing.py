"""Tests for mixing sources according to per-source word budgets."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from flowsieve.llm import mixing, queries
from flowsieve.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.helpers import rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    with_clashing_columns,
    words_of,
)

SKEWED_ROWS = [
    (i, random_text(i, i % 40), "hot" if i % 10 else (None, "Z", "é", "a")[i // 10 % 4])
    for i in range(400)
] + [(400, None, "wordless"), (401, random_text(401, 2_000), "b")]


def compute_redistributed_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, capped = {source: i % 3 + 1 for i, source in enumerate(sources)}, {}
    while True:
        remaining = sum(source_sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 3 * source_sizes[source]
            for source in targets
            if targets[source] > 3 * source_sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def assert_plan_meets_budgets(plan_df, table):
    source_sizes = Counter()
    sampled_totals = Counter()
    truncated_counts = Counter()
    for _, text, source in table:
        source_sizes[source] += len(words_of(text))
    targets = compute_redistributed_targets(source_sizes)
    actual = rows(plan_df)
    assert Counter(row[:2] for row in actual) == Counter(
        (i, len(words_of(t))) for i, t, _ in table
    )
    for _, doc_size, source_size, target, sampled_words, source in actual:
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        epochs = round(target) // max(source_size, 1)
        assert epochs * doc_size <= sampled_words <= min(epochs + 1, 3) * doc_size
        sampled_totals[source] += sampled_words
        truncated_counts[source] += bool(doc_size and sampled_words % doc_size)
    assert all(
        abs(sampled_totals[source] - target) <= 0.5
        for source, target in targets.items()
    )
    assert max(truncated_counts.values()) <= 1


@pytest.mark.parametrize("table", [SKEWED_ROWS, EDGE_CASE_ROWS], ids=["skewed", "odd"])
def test_each_source_meets_exact_word_budget(spark, table):
    docs = with_clashing_columns(make_documents(spark, table))
    plan_df = plan_mix(docs, queries.MIX)
    mixed_df = mix_sources(docs, queries.MIX)
    assert_plan_meets_budgets(plan_df, table)
    assert mixed_df.dtypes == docs.dtypes
    word_count_diffs = Counter()
    for doc_id, text in rows(mixed_df, "doc_id", "text"):
        assert any(
            i == doc_id and (full_text or "").startswith(text)
            for i, full_text, _ in table
        )
        word_count_diffs[doc_id] += len(words_of(text))
    for doc_id, sampled_words in rows(plan_df, "doc_id", "taken"):
        word_count_diffs[doc_id] -= sampled_words
    assert not any(word_count_diffs.values())


def test_source_mix_query_meets_budgets(spark, data_dir):
    table = corpus.read_table_rows(data_dir, "documents", "doc_id", "text", "source")
    assert_plan_meets_budgets(queries.source_mix(spark, data_dir), table)


def test_mix_depends_on_seed_but_not_on_partitioning(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "37")
    config = MixConfig({"hot": 1}, share=0.5)
    baseline = rows(plan_mix(make_documents(spark, SKEWED_ROWS), config))
    assert (
        rows(
            plan_mix(
                make_documents(other_session, SKEWED_ROWS[::-1]).repartition(3), config
            )
        )
        == baseline
    )
    assert (
        rows(
            plan_mix(
                make_documents(spark, SKEWED_ROWS), MixConfig({"hot": 1}, 0.5, seed=1)
            )
        )
        != baseline
    )
    assert {source for *_, sampled_words, source in baseline if sampled_words} == {
        "hot"
    }


def test_handles_empty_input_and_rejects_too_many_sources(spark, monkeypatch):
    assert rows(plan_mix(make_documents(spark, []), queries.MIX)) == []
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="at most 3 sources"):
        plan_mix(
            make_documents(spark, SKEWED_ROWS).withColumn("source", col("doc_id")),
            queries.MIX,
        )
