"""Tests for the corpus pipeline stages, from raw documents to shards."""

from collections import Counter

import pytest

import corpus_pipeline
from flowsieve.llm.queries import read_table
from tests.helpers import rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    with_clashing_columns,
    words_of,
)


def run_stages(spark, docs, data_dir, output_dir):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1] if results else docs, data_dir).write.parquet(
            str(output_dir / name)
        )
        results.append(spark.read.parquet(str(output_dir / name)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_injected_documents_are_dropped_at_expected_stage(spark, data_dir, tmp_path):
    texts = dict(corpus.read_table_rows(data_dir, "documents", "doc_id", "text"))
    items = [text for (text,) in corpus.read_table_rows(data_dir, "benchmark", "text")]
    labels = corpus.read_table_rows(data_dir, "labels", "doc_id", "quality", "toxic")
    toxic_ids = {i for i, _, is_toxic in labels if is_toxic}
    good_ids = {i for i, is_good, _ in labels if is_good} - toxic_ids
    original, base_text = [texts[i] for i in sorted(good_ids) if len(texts[i]) > 3_000][
        :2
    ]
    # Synthetic spam, exact and near duplicates, and a benchmark leak with one character deleted.
    spam_id, duplicate_id, near_duplicate_id, leak_id = injected_ids = range(
        10**6, 10**6 + 4
    )
    injected_texts = [
        "Buy$$$ now### " * 80,
        original,
        f"Hello {original}",
        base_text[:900] + items[0][1:],
    ]
    docs = read_table(spark, data_dir, "documents").union(
        make_documents(spark, zip(injected_ids, injected_texts))
    )

    results = run_stages(spark, docs, data_dir, tmp_path)
    accepted, unique, clean, mixed, sharded = (
        rows(df, "doc_id", "text") for df in results
    )
    accepted_ids, unique_ids, clean_ids = (
        dict(records).keys() for records in (accepted, unique, clean)
    )
    assert (
        accepted_ids & set(injected_ids) == {duplicate_id, near_duplicate_id, leak_id}
        and spam_id not in accepted_ids
    )
    assert len(good_ids & accepted_ids) >= 0.99 * len(good_ids)
    assert len(toxic_ids & accepted_ids) <= 0.05 * len(toxic_ids)
    assert unique_ids & set(injected_ids) == {leak_id}
    assert len({text for _, text in unique}) == len(unique) > 0.85 * len(accepted)
    contaminated_ids = {i for i, text in unique if any(item in text for item in items)}
    assert unique_ids - clean_ids == contaminated_ids | {leak_id}
    word_counts = [
        sum(len(words_of(text)) for _, text in records) for records in (clean, mixed)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], abs=10)
    assert (
        dict(mixed).keys() < clean_ids
        and 1 < max(Counter(i for i, _ in mixed).values()) <= 3
    )
    assert sharded == mixed


@pytest.mark.parametrize("table", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_empty_input(spark, tiny_dir, name, table):
    docs = with_clashing_columns(make_documents(spark, table))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, tiny_dir)
    actual = rows(result_df, "doc_id", "text")
    assert result_df.columns == docs.columns
    assert {i for i, _ in actual} <= {i for i, *_ in table}
    blank_count = sum(not words_of(text) for _, text in actual)
    assert blank_count == (
        0 if name in ("quality_classifier", "source_mixing") or not table else 4
    )


def test_pipeline_writes_shards_end_to_end(spark, tiny_dir, tmp_path):
    corpus_pipeline.main([tiny_dir, str(tmp_path / "shards")])
    assignments = rows(spark.read.parquet(str(tmp_path / "shards")), "shard", "slot")
    assert len(set(assignments)) == len(assignments) > 100
    assert len({shard for shard, _ in assignments}) >= 23
