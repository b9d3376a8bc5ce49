"""Tests for fuzzy matching of benchmark items. All edited passages are synthetic test data."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsieve.llm import cgk, decontamination, queries
from flowsieve.llm.decontamination import (
    LeakSearchConfig,
    normalize_text,
    drop_contaminated,
    edits_within,
    substring_edit_distance,
    find_leaks,
)
from flowsieve.runtime import create_local_dataframe
from tests.helpers import rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    with_clashing_columns,
)


def make_benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def collect_leaks(leaks_df):
    return {
        (row.doc_id, item_id): edits
        for row in leaks_df.collect()
        for item_id, edits in row.leaks
    }


def apply_random_edits(text, num_edits, rng):
    for position in sorted(rng.sample(range(len(text)), num_edits), reverse=True):
        num_deleted, inserted = rng.choice([(1, "q"), (1, ""), (0, "e")])
        text = text[:position] + inserted + text[position + num_deleted :]
    return text


@settings(deadline=None)
@given(
    st.text("abé", min_size=1, max_size=70),
    st.text("abé", max_size=90),
    st.integers(0, 9),
)
def test_edit_distance_matches_full_dp_table(item, text, max_edits):
    row = [0] * (len(text) + 1)
    for i, item_char in enumerate(item, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    assert substring_edit_distance(item, text) == min(row)
    assert edits_within(item, text, max_edits) == (
        min(row) if min(row) <= max_edits else None
    )


def test_cgk_embedding_realigns_after_deletion():
    text = np.random.default_rng(0).integers(97, 123, 400, np.uint8)
    characters = np.concatenate([text, np.delete(text, 5)])
    distances = []
    for seed in range(50):
        walk = cgk.embed(
            characters, np.array([0, 400]), 500, np.random.default_rng(seed)
        )
        distances.append(sum(int(symbols[0] != symbols[1]) for symbols, _ in walk))
    assert np.median(distances) < 25


@pytest.mark.parametrize(
    "limit",
    [("MAX_FILTER_ORDER", 8), ("MAX_FILTER_KEYS", 8_000)],
    ids=["full", "several filters"],
)
def test_finds_exact_matches_of_any_length_at_any_offset(spark, monkeypatch, limit):
    monkeypatch.setattr(decontamination, *limit)
    items = [
        (n, normalize_text(random_text(n, 400))[:n])
        for n in (12, 23, 24, 48, 95, 96, 200, 384, 1_500)
    ]
    table = [
        (100 * n + offset, "0" * offset + item.upper())
        for n, item in items
        for offset in range(0, 60, 3)
    ]
    table += [(-n, random_text(n + 5_000, 80) + item[: n // 2]) for n, item in items]
    leaks_df = find_leaks(
        make_documents(spark, table), make_benchmark(spark, items), LeakSearchConfig(0)
    )
    assert collect_leaks(leaks_df) == {(i, i // 100): 0 for i, _ in table if i > 0}


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(max_edit_percent=5, target_recall=0.99)],
)
def test_meets_target_recall_at_max_edit_distance(spark, data_dir, search):
    rng = random.Random(0)
    items = corpus.read_table_rows(data_dir, "benchmark", "item_id", "text")
    table, expected = [], {}
    for doc_id, (item_id, text) in enumerate(items * 20):
        item = normalize_text(text)
        max_edits = len(item) * search.max_edit_percent // 100
        edited_item = apply_random_edits(
            item, max_edits if doc_id < 15 * len(items) else 2 * max_edits, rng
        )
        table.append(
            (
                doc_id,
                f"{random_text(doc_id, doc_id % 37)} {edited_item} {random_text(doc_id + 5_000, 9)}",
            )
        )
        if (
            distance := substring_edit_distance(item, normalize_text(table[-1][1]))
        ) <= max_edits:
            expected[doc_id, item_id] = distance
    actual = collect_leaks(
        find_leaks(make_documents(spark, table), make_benchmark(spark, items), search)
    )
    assert actual.items() <= expected.items()
    assert len(actual) >= search.target_recall * len(expected)


def test_benchmark_leaks_query_matches_brute_force(spark, data_dir):
    texts, items = (
        [
            (key, normalize_text(text))
            for key, text in corpus.read_table_rows(data_dir, name, column, "text")
        ]
        for name, column in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    distances = {
        (i, j): edits_within(item, text, len(item) // 10)
        for i, text in texts
        for j, item in items
    }
    expected = {
        pair: distance for pair, distance in distances.items() if distance is not None
    }
    assert collect_leaks(queries.benchmark_leaks(spark, data_dir)) == expected != {}


def test_handles_edge_case_rows(spark):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    items = [
        (1, None),
        (2, ""),
        (3, "Word"),
        (None, random_text(7, 40)),
        (5, random_text(8, 60_000)[-200:]),
    ]
    items = with_clashing_columns(make_benchmark(spark, items * 2))
    leaks_df = find_leaks(docs, items)
    assert leaks_df.count() == len(EDGE_CASE_ROWS)
    leaks = rows(leaks_df.filter("contaminated"), "doc_id", "leaks.item_id")
    assert leaks == [(None, [None]), (2**63 - 1, [5])]
    clean_df = drop_contaminated(docs, items)
    assert (clean_df.columns, clean_df.count()) == (
        docs.columns,
        len(EDGE_CASE_ROWS) - 2,
    )


def test_handles_empty_input(spark):
    table = [(1, random_text(1, 30))]
    assert rows(
        find_leaks(make_documents(spark, table), make_benchmark(spark, []))
    ) == [(1, False, [])]
    assert (
        rows(find_leaks(make_documents(spark, []), make_benchmark(spark, table))) == []
    )
