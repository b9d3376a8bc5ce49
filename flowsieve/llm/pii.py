"""Detection and redaction of personally identifiable information (PII).

Regex rules with validators detect email addresses, IP addresses, card numbers and phone numbers in
standard formats. A semi-Markov conditional random field covers what they miss: obfuscated
addresses, national phone formats, IPv6 and credentials. The model is fitted on a bounded sample and
has a fixed size, so detection is a single pass over the corpus with no shuffle.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    length,
    make_valid_utf8,
    struct,
)

from flowsieve.llm.pii_patterns import Span, find_pattern_spans
from flowsieve.llm.samples import sample_rows
from flowsieve.llm.span_features import ANCHOR_PATTERN
from flowsieve.llm.span_model import SpanModel, fit_span_model
from flowsieve.llm.texts import arrow_schema, block_slices, sanitize_text

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
BLOCK_BYTES = 1 << 17


def fit_pii_model(
    examples: DataFrame,
    max_examples: int = 4_000,
    max_characters: int = 1_000,
    seed: int = 42,
) -> SpanModel:
    """Fit a span model on rows of ``text`` and ``spans``, an array of ``(kind, start, end)``.

    Training uses a hash-based sample of at most ``max_examples`` texts. Texts longer than
    ``max_characters`` are excluded, so label sentences rather than documents. Null spans are
    ignored. A model fitted without any labelled spans detects nothing.
    """
    rows = examples.select(sanitize_text(), array_compact("spans").alias("spans"))
    rows = rows.filter(length("text") <= max_characters)
    sample = sample_rows(rows, struct("text", "spans"), max_examples, seed).collect()
    spans = [
        [Span(*span) for span in row.spans or () if None not in span] for row in sample
    ]
    return fit_span_model([row.text for row in sample], spans, seed=seed)


def find_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans``, an array of ``(kind, start, end, by_pattern)`` sorted by position.

    Offsets are in code points, end exclusive. All pattern spans are included, and those of
    different kinds may overlap. Model spans are added only if they overlap no pattern span. Null
    or empty texts have no spans. Each row is processed independently, regardless of its id.
    """
    spans_arrow_type = arrow_schema(f"spans {SPANS_TYPE}").field(0).type

    @arrow_udf(SPANS_TYPE)
    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = [[] for _ in range(len(texts))]
        rows = pc.indices_nonzero(pc.match_substring_regex(texts, ANCHOR_PATTERN))
        candidate_texts = texts.take(rows)
        for block in block_slices(candidate_texts, BLOCK_BYTES):
            batch = candidate_texts[block].to_pylist()
            for row, text, model_spans in zip(
                rows[block].to_pylist(), batch, model.decode(batch)
            ):
                spans_by_row[row] = _merge_spans(
                    find_pattern_spans(text), model_spans, len(text)
                )
        return pa.array(spans_by_row, spans_arrow_type)

    return docs.withColumn("spans", detect_spans(sanitize_text()))


def redacted_text(text: Column | str = "text", spans: Column | str = "spans") -> Column:
    """Replace each span from ``find_pii`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null texts stay null.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return redact(make_valid_utf8(text), spans)


def _merge_spans(
    pattern_spans: list[Span], model_spans: list[Span], text_length: int
) -> list[tuple]:
    covered = bytearray(text_length)
    for _, start, end in pattern_spans:
        covered[start:end] = b"\1" * (end - start)
    extra_spans = [
        (*span, False)
        for span in model_spans
        if not any(covered[span.start : span.end])
    ]
    return sorted(
        [(*span, True) for span in pattern_spans] + extra_spans,
        key=lambda span: span[1:3],
    )


def _redact(text: str | None, spans: list[dict] | None) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
