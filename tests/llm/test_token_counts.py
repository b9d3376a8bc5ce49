"""Tests for token attribution to sections, checked against an independent tokenizer's offsets."""

import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from flowsieve.llm import queries
from flowsieve.llm.token_counts import (
    ATTRIBUTION_RULES,
    attribute_tokens,
    concat_fields,
    load_vocabulary,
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

SECTIONED_DOCUMENTS_SCHEMA = (
    "doc_id long, text string, parts array<struct<name: string, start: int, end: int>>"
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def characters_of_tokens():
    """Return a function that lists the character positions covered by each token of a text."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True

    def get_token_positions(text):
        char_positions = iter(
            [i for i, character in enumerate(text) for _ in character.encode()]
        )
        tokens = tokenizer.encode(text, add_special_tokens=False).tokens
        return [sorted({next(char_positions) for _ in token}) for token in tokens]

    return get_token_positions


def brute_force_token_counts(tokens, sections, rule):
    section_by_position = {
        pos: i
        for i, (_, start, end) in enumerate(sections)
        for pos in range(start, end)
    }
    counts = [0] * len(sections)
    crossing = 0
    outside = 0
    for token in tokens:
        overlaps = Counter(
            section_by_position[pos] for pos in token if pos in section_by_position
        )
        crossing = crossing + (len(overlaps) > 1)
        outside = outside + (not overlaps)
        if overlaps:
            section_by_rule = {"first": min(overlaps), "last": max(overlaps)}
            counts[section_by_rule.get(rule, overlaps.most_common(1)[0][0])] += 1
    return len(tokens), crossing, outside, counts


def collect_token_counts(df):
    return rows(
        df, "doc_id", "n_tokens", "crossing_tokens", "outside_tokens", "sections.tokens"
    )


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attributes_tokens_crossing_section_boundaries(
    spark, vocabulary, characters_of_tokens, rule
):
    rng, records = random.Random(0), []
    for doc_id in range(40):
        text = f"Information 日本語😀 isn't <|endoftext|>  \n\n {random_text(doc_id, 8)} understanding"
        boundaries = sorted(rng.sample(range(len(text) + 1), 40))
        sections = [
            ("part", *span)
            for span in zip(boundaries, boundaries[1:])
            if rng.random() < 0.8
        ]
        records.append((doc_id, text, sections))
    actual = collect_token_counts(
        attribute_tokens(
            create_local_dataframe(spark, records, SECTIONED_DOCUMENTS_SCHEMA),
            vocabulary,
            "parts",
            rule,
        )
    )
    assert actual == [
        (i, *brute_force_token_counts(characters_of_tokens(text), doc_sections, rule))
        for i, text, doc_sections in records
    ]
    assert all(crossing for _, _, crossing, *_ in actual)


def test_report_counts_tokens_per_paragraph(spark, tiny_dir, characters_of_tokens):
    expected = []
    for doc_id, text in sorted(
        corpus.read_table_rows(tiny_dir, "documents", "doc_id", "text")
    ):
        paragraphs = [
            ("", *match.span())
            for match in re.finditer("[^\r\n]+[\r\n]*|[\r\n]+", text)
        ]
        expected.append(
            (
                doc_id,
                *brute_force_token_counts(
                    characters_of_tokens(text), paragraphs, "majority"
                ),
            )
        )
    assert collect_token_counts(queries.paragraph_tokens(spark, tiny_dir)) == expected


def test_concatenated_fields_are_tokenized_together(spark, vocabulary):
    df = create_local_dataframe(
        spark,
        [(1, "in", None, "formation")],
        "doc_id long, z string, y string, x string",
    )
    result_df = attribute_tokens(
        concat_fields(df, ["z", "y", "x"], ""), vocabulary, "sections"
    )
    token_counts = rows(result_df, "n_tokens", "sections.name", "sections.tokens")
    assert token_counts == [(1, ["z", "y", "x"], [0, 0, 1])]


def test_handles_malformed_sections(spark, vocabulary):
    malformed_sections = [("a", 3, 99), None, ("c", None, 2), ("b", -5, 7)]
    records = [
        (1, "one two three", malformed_sections),
        (2, "one", None),
        (3, None, [("a", 0, 4)]),
    ]
    result_df = attribute_tokens(
        create_local_dataframe(spark, records, SECTIONED_DOCUMENTS_SCHEMA).coalesce(1),
        vocabulary,
        "parts",
    )
    assert collect_token_counts(result_df) == [
        (1, 3, 0, 0, [0, 0, 2, 1]),
        (2, 1, 0, 1, []),
        (3, 0, 0, 0, [0]),
    ]


def test_handles_edge_case_rows_and_empty_input(
    spark, vocabulary, characters_of_tokens
):
    records = [
        *EDGE_CASE_ROWS,
        *((n, " \n" * n + "a" + "\n" * n, None) for n in (128, 129, 257, 258, 600)),
    ]
    result_df = attribute_tokens(
        with_clashing_columns(make_documents(spark, records)), vocabulary
    )
    expected = Counter(
        (i, len(characters_of_tokens(text or "")), 0) for i, text, _ in records
    )
    assert Counter(rows(result_df, "doc_id", "n_tokens", "outside_tokens")) == expected
    assert rows(attribute_tokens(make_documents(spark, []), vocabulary)) == []


def test_handles_millions_of_consecutive_spaces(spark, vocabulary):
    docs = make_documents(spark, [(1, " " * 2_000_000 + "x")])
    assert rows(attribute_tokens(docs, vocabulary), "n_tokens") == [(2_000_000,)]
