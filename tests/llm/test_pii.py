"""Tests for PII detection. All addresses, numbers and secrets here are synthetic."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsieve.llm import queries
from flowsieve.llm.pii import find_pii, fit_pii_model, redacted_text
from flowsieve.llm.pii_examples import generate_synthetic_examples
from flowsieve.llm.pii_patterns import find_pattern_spans
from flowsieve.llm.span_model import IMPOSSIBLE_SCORE, viterbi_decode, compute_marginals
from tests.helpers import rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    with_clashing_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn = sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def prose_docs(spark):
    return make_documents(spark, [(i, random_text(i, 80)) for i in range(200)])


@pytest.fixture(scope="module")
def model(prose_docs):
    return fit_pii_model(generate_synthetic_examples(prose_docs))


@settings(deadline=None, max_examples=2_000)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.+- (é٣0", "a@b.c", "1.2", "255.", "256", "0000000", "4111"]
        )
    )
)
def test_optimized_patterns_match_reference_patterns(fragments):
    assert find_pattern_spans("".join(fragments)) == find_reference_spans(
        "".join(fragments)
    )


def enumerate_labellings(scores, transitions, start=0, prev_label=None):
    """Yield the score and ``(start, end, label)`` segments of every labelling of one text."""
    if start == len(scores):
        yield 0.0, []
    for offset, label in np.ndindex(scores.shape[1:]):
        if (
            start + offset < len(scores)
            and scores[start, offset, label] > IMPOSSIBLE_SCORE
        ):
            segment_score = scores[start, offset, label] + (
                0 if prev_label is None else transitions[prev_label, label]
            )
            for suffix_score, segments in enumerate_labellings(
                scores, transitions, start + offset + 1, label
            ):
                yield segment_score + suffix_score, [
                    (start, start + offset + 1, label),
                    *segments,
                ]


@pytest.mark.parametrize("seed", range(8))
def test_marginals_and_viterbi_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(-0.7, 1, (6, 3, 3))
    transitions = np.pad(rng.normal(size=(2, 2)), (0, 1))
    scores[:, :, 2] = [0, IMPOSSIBLE_SCORE, IMPOSSIBLE_SCORE]
    labellings = list(enumerate_labellings(scores, transitions))
    normalizer = sum(np.exp(score) for score, _ in labellings)
    expected = np.zeros_like(scores)
    expected_pairs = np.zeros_like(transitions)
    for score, segments in labellings:
        for start, end, label in segments:
            expected[start, end - start - 1, label] += np.exp(score) / normalizer
        for prev_segment, next_segment in zip(segments, segments[1:]):
            expected_pairs[prev_segment[2], next_segment[2]] += (
                np.exp(score) / normalizer
            )
    actual, actual_pairs = compute_marginals(scores[:, :, None], transitions)
    assert np.allclose(actual[:, :, 0], expected) and np.allclose(
        actual_pairs, expected_pairs
    )

    entities = [
        (i + j + 1, i, k, scores[i, j, k])
        for i, j, k in np.ndindex(6, 3, 2)
        if i + j < 6
    ]
    assert viterbi_decode(entities, transitions) == [
        segment for segment in max(labellings)[1] if segment[2] < 2
    ]


def test_model_is_accurate_on_held_out_examples(prose_docs, model):
    held_out = generate_synthetic_examples(prose_docs, count=1_000, seed=7).collect()
    decoded = model.decode([row.text for row in held_out])
    expected = {(i, *span) for i, row in enumerate(held_out) for span in row.spans}
    predicted = {(i, *span) for i, spans in enumerate(decoded) for span in spans}
    assert len(expected & predicted) >= 0.97 * max(len(expected), len(predicted))


def test_redacts_obfuscated_pii_without_false_positives(spark, model):
    non_pii_text = "In 1999 v2.10.3 cost $1,250.00 on 2024-03-01 at 12:30:45, see 4111111111111112 now"
    secret = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"
    cases = {
        "😀 ask jane.roe [at] example [dot] org today": "😀 ask [EMAIL] today",
        "ring (202) 555-0143, or +1 202 555 0143.": "ring [PHONE], or [PHONE].",
        "seen from 192[.]0[.]2[.]17 and 192.0.2.18": "seen from [IP] and [IP]",
        f'set token = "{secret}" first': 'set token = "[SECRET]" first',
        "paid 4111.1111.1111.1111 by 4111111111111111@example.com": "paid [CARD] by [CARD]",
        non_pii_text: non_pii_text,
    }
    pii_df = find_pii(make_documents(spark, list(enumerate(cases))), model)
    assert dict(rows(pii_df.select("text", redacted_text()))) == cases


def find_injected_spans(text):
    """Yield spans of injected secrets and valid cards. Patterns miss cards next to another number."""
    for match in re.finditer(r'(?i)(?<=token = ")\w+', text):
        yield f"secret:{match.start()}:{match.end()}"
    for match in re.finditer(r"\b\d{16}\b", text):
        if find_reference_spans(match[0]):
            yield f"card:{match.start()}:{match.end()}"


def test_report_includes_pattern_and_injected_spans(spark, data_dir):
    texts = dict(corpus.read_table_rows(data_dir, "documents", "doc_id", "text"))
    report_rows = rows(queries.personal_data(spark, data_dir))
    added_kinds = []
    assert [row[0] for row in report_rows] == sorted(texts)
    for doc_id, *counts, digest, spans, _ in report_rows:
        pattern_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in pattern_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in pattern_spans
        ] == pattern_spans
        assert set(filter(None, spans.split(","))) == {
            *pattern_spans,
            *find_injected_spans(texts[doc_id]),
        }
        added_kinds += [
            span.split(":")[0]
            for span in spans.split(",")
            if span and span not in pattern_spans
        ]
    assert {"secret", "card"} <= set(added_kinds)


def test_handles_edge_case_rows(spark, model):
    long_rows = [
        (7, "a" * 300_000 + " " + "9" * 300_000 + ".1.1.1 x@example.com", None)
    ]
    pii_df = find_pii(
        with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS + long_rows)), model
    )
    changed = [
        redacted
        for text, redacted in rows(pii_df.select("text", redacted_text()))
        if redacted != text
    ]
    assert pii_df.count() == len(EDGE_CASE_ROWS) + 1
    assert changed == [long_rows[0][1].replace("x@example.com", "[EMAIL]")]


def test_model_fitted_on_empty_corpus_adds_no_spans(spark):
    empty_df = make_documents(spark, [])
    untrained_model = fit_pii_model(generate_synthetic_examples(empty_df))
    assert rows(find_pii(empty_df, untrained_model)) == []
    pii_df = find_pii(
        make_documents(spark, [(1, "x@example.com 555-0143")]), untrained_model
    )
    assert rows(pii_df, "spans.kind") == [(["email"],)]
