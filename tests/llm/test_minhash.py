"""Tests for MinHash near-duplicate detection against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flowsieve.llm import minhash, queries, queries_sql
from flowsieve.llm.minhash import MinHashConfig, drop_near_duplicates, near_duplicates
from tests.helpers import rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    with_clashing_columns,
    words_of,
)


def brute_force_clusters(table, shingle_size):
    def extract_shingles(text):
        words = words_of(text, lower=True)
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = {doc_id: extract_shingles(text) for doc_id, text in table}
    pairs = combinations(shingle_sets.items(), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    roots = corpus.components(shingle_sets, edges)
    return sorted(
        (i, len(shingles), roots[i], i == roots[i])
        for i, shingles in shingle_sets.items()
    )


def make_edge_case_corpus():
    """Build clusters near the Jaccard threshold, a long edit chain and texts sharing only boilerplate."""
    rng = random.Random(3)

    def replace_words(text, num_edits):
        words = text.split()
        for position in rng.sample(range(len(words)), num_edits):
            words[position] = f"x{rng.random()}"
        return " ".join(words)

    texts = [replace_words(random_text(1, 120), rng.randint(0, 4)) for _ in range(150)]
    texts += [replace_words(random_text(2, 100), rng.randint(1, 2)) for _ in range(80)]
    texts += [
        f"{random_text(3, 60)} {random_text(100 + i, rng.randint(3, 30))}"
        for i in range(150)
    ]
    texts += [random_text(4, 80)]
    for _ in range(25):
        texts.append(replace_words(texts[-1], 1))
    threshold_pair = ["a b c d e f g", "a b c d e f g h"]
    texts += [
        *threshold_pair,
        "One  two",
        "one\ttwo",
        "ÉA",
        "éa",
        "",
        "",
        None,
        "z " * 50,
        "z z z z",
    ]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize(
    "banding", [MinHashConfig(shingle_words=4), MinHashConfig(tile_bytes=20_000)]
)
def test_components_match_brute_force(spark, banding):
    table = make_edge_case_corpus()
    clusters_df = near_duplicates(make_documents(spark, table), banding)
    assert rows(clusters_df) == brute_force_clusters(table, banding.shingle_words)


def test_document_duplicates_query_matches_reference_sql(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    expected = corpus.sql_rows(queries_sql.DOCUMENT_DUPLICATES, "documents", table)
    assert rows(queries.document_duplicates(spark, data_dir)) == expected


def test_half_key_collision_rate_matches_theoretical_probability():
    texts = [random_text(seed, 103).split() for seed in range(300)]
    texts = [" ".join(words[:length]) for words in texts for length in (103, 83)]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    half_keys = np.array(
        minhash._compute_signatures(batch, MinHashConfig(shingle_words=4))[
            3
        ].to_pylist()
    )
    assert (half_keys[::2] == half_keys[1::2]).mean() == pytest.approx(0.8**4, abs=0.02)
    assert MinHashConfig().recall(0.8) > 0.999999


def test_handles_edge_case_rows(spark):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    actual = Counter(rows(near_duplicates(docs), "doc_id", "component_id", "kept"))
    representatives = [(i, i, True) for i, *_ in EDGE_CASE_ROWS if i != 6]
    assert actual == Counter([*representatives, (6, 5, False)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id") == [
        (i,) for i in (None, None, -(2**63), 1, 2, 3, 4, 5, 2**63 - 1)
    ]


def test_handles_empty_input(spark):
    assert rows(near_duplicates(make_documents(spark, []))) == []
