"""Tests for tokenization, skew-aware joins and connected components."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, unhex

from flowsieve.llm import joins
from flowsieve.llm.components import connected_components
from flowsieve.llm.texts import block_slices, split_words, sanitize_text
from flowsieve.runtime import materialize, create_local_dataframe
from tests.helpers import rows
from tests.llm.corpus import components, words_of


@settings(deadline=None)
@given(st.lists(st.text("ab\x00é \t\x0b\x1c ", max_size=30), min_size=1, max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert np.diff(words.offsets).tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_block_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["a" * 4, "", "b" * 25, "c" * 4, "d" * 4])
    assert list(block_slices(texts, 10)) == [slice(0, 3), slice(3, 4), slice(4, 5)]
    assert list(block_slices(texts[:0])) == []


def test_sanitize_text_replaces_invalid_utf8(spark):
    # The 0xFF byte is deliberately invalid UTF-8, injected for this test.
    invalid_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert rows(invalid_df.select(sanitize_text())) == [("a�b",)]


def test_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(3_000).withColumn("key", greatest(col("id"), lit(2_400)))
    groups_df = materialize(joins.count_groups(skewed_df, ["key"]))
    joined_df = joins.join_groups(skewed_df, groups_df, ["key"], "id", lane_rows=20)
    actual = rows(
        joined_df.withColumn("task", spark_partition_id()), "id", "members", "task"
    )
    assert [row[:2] for row in actual] == [
        (i, 2_401 if i <= 2_400 else 1) for i in range(3_000)
    ]
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 900


@pytest.mark.parametrize("most", [0, 100])
def test_filter_by_keys_with_and_without_broadcast(spark, monkeypatch, most):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", most)
    df, keys_df = spark.range(4), spark.range(2, 9)
    assert rows(joins.filter_by_keys(df, col("id"), keys_df)) == [(2,), (3,)]
    assert rows(joins.filter_by_keys(df, col("id"), keys_df, "anti")) == [(0,), (1,)]


def test_tiled_self_join_emits_each_pair_once_with_bounded_tile_size(spark):
    table = [(i, int(i < 90), i % 3 > 0, i % 3 < 2) for i in range(96)]
    df = create_local_dataframe(
        spark, table, "id long, group long, visits boolean, hosts boolean"
    )

    def generate_pairs(tile):
        left_ids, right_ids = (
            tile["id"].filter(tile[side]).to_pylist() for side in ("visits", "hosts")
        )
        pairs = [
            100 * left_id + right_id for left_id in left_ids for right_id in right_ids
        ]
        return [pairs, [len(tile)] * len(pairs)]

    actual = rows(
        joins.tiled_self_join(
            df, "id", lit(0.1), generate_pairs, "pair long, size long"
        )
    )
    expected = [
        100 * a[0] + b[0]
        for a in table
        for b in table
        if a[1] == b[1] and a[2] and b[3]
    ]
    assert [pair for pair, _ in actual] == expected
    assert max(size for _, size in actual) <= 35


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(-50, 50), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(900, 999)),
        (7_000, 7_000),
    ]
    edges += [(rng.randrange(100, 500), rng.randrange(500, 800)) for _ in range(300)]
    expected = components(
        {node for edge in edges for node in edge} - {7_000}, edges[:198] + edges[199:]
    )
    components_df = connected_components(
        create_local_dataframe(spark, edges * 2, "a long, b long")
    )
    assert dict(rows(components_df)) == expected
