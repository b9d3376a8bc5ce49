"""Tests for assigning documents to shards balanced by byte size."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from flowsieve.llm import queries
from flowsieve.llm.sharding import assign_shards, write_shards
from tests.helpers import rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_clashing_columns

DOCUMENT_ROWS = [(i, f"{i // 2} " + "é" * (i // 2 % 50)) for i in range(6_000)]


def assert_balanced(sharded_df, records, num_shards):
    actual = rows(sharded_df, "doc_id", "size", "shard", "slot")
    expected_sizes = Counter(
        (i, len((text or "").encode()) + 8) for i, text, *_ in records
    )
    assert Counter(row[:2] for row in actual) == expected_sizes
    mean_shard_size = sum(row[1] for row in actual) / num_shards
    max_doc_size = max(row[1] for row in actual)
    assert {row[2] for row in actual} <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = [row for row in actual if row[2] == shard]
        assert sorted(row[3] for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row[1] for row in shard_rows) - mean_shard_size) <= max(
            0.05 * mean_shard_size, max_doc_size
        )


def test_sharding_colocates_duplicates_and_is_deterministic(spark):
    sharded_df = assign_shards(make_documents(spark, DOCUMENT_ROWS), 7)
    assert_balanced(sharded_df, DOCUMENT_ROWS, 7)
    shards_by_text = defaultdict(set)
    for text, shard in rows(sharded_df, "text", "shard"):
        shards_by_text[text].add(shard)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert rows(
        assign_shards(make_documents(spark, DOCUMENT_ROWS[::-1]).repartition(3), 7)
    ) == rows(sharded_df)


@pytest.mark.parametrize(
    "ids", [range(-3_000, 0), [None] * 3_000], ids=["copies", "repeated row"]
)
def test_skewed_text_is_spread_across_shards_and_partitions(spark, ids):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    records = DOCUMENT_ROWS + [(i, "hot " * 30) for i in ids]
    sharded_df = assign_shards(make_documents(session, records), 24)
    assert_balanced(sharded_df, records, 24)
    partition_counts = Counter(
        partition
        for _, partition in rows(sharded_df.select("slot", spark_partition_id()))
    )
    assert max(partition_counts.values()) < 2_000


def test_report_runs_without_python_udfs(spark, data_dir):
    records = corpus.read_table_rows(data_dir, "documents", "doc_id", "text")
    report_df = queries.document_shards(spark, data_dir)
    assert_balanced(report_df, records, 24)
    expected = sorted(
        (i, zlib.crc32(text.encode()), "bytes", None) for i, text in records
    )
    assert rows(report_df, "doc_id", "text_crc32", "law", "grown_shard") == expected
    assert not any(
        node in corpus.physical_plan(report_df)
        for node in ("Python", "Arrow", "Pandas")
    )


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded_df = assign_shards(make_documents(spark, DOCUMENT_ROWS[:300]), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert rows(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == rows(sharded_df)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3


def test_handles_edge_case_rows_and_empty_input(spark):
    sharded_df = assign_shards(
        with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS)), 4
    )
    assert_balanced(sharded_df, EDGE_CASE_ROWS, 4)
    assert set(rows(sharded_df, "key", "range")) == {("x", "x")}
    assert rows(assign_shards(make_documents(spark, []), 4)) == []
