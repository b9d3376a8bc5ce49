"""Score documents with an n-gram model represented as a weighted backoff automaton.

Every history seen in training is a state, every seen n-gram an arc, and a failure arc leads from
each state to that of its next shorter history (Allauzen et al., "Generalized Algorithms for
Constructing Statistical Language Models", ACL 2003). With Dirichlet smoothing of strength ``a``,

    P(w | h) = (count(h w) + a * P(w | shorter h)) / (count(h) + a),

so a failure arc has weight ``a / (count(h) + a)`` and each state's probabilities sum to one. The
empty history uses a unigram model with add-one smoothing.

Nothing is pruned, so the automaton grows with the corpus and stays distributed. Each block of
documents fetches counts only for the states and arcs it can reach, and traverses that subgraph.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length, pmod, xxhash64

from flowsieve.llm.arrays import (
    GOLDEN_GAMMA,
    expand_segments,
    mix64,
    lengths_to_offsets,
    segment_sums,
)
from flowsieve.llm.corpus_counts import (
    FAN_OUT,
    CorpusTotals,
    count_in_corpus,
    read_responses,
)
from flowsieve.llm.texts import (
    arrow_schema,
    block_slices,
    select_id_and_text,
    split_words,
)

# Unigram keys are odd, with 62 hash bits. Longer n-gram keys are even, with 55 to cut shuffle size.
END_KEY = np.uint64(1)
NGRAM_KEY_MASK = np.uint64((1 << 63) - (1 << 8))
LANE_TOKENS = 64

SCORES_SCHEMA = (
    "doc_id bigint, trains boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class NgramModel:
    """Settings for an n-gram model of ``order`` 2 or more, smoothed with ``prior_strength``.

    A task holds about ``block_bytes`` of text. Neither that nor ``fan_out`` affects the scores.
    """

    order: int = 3
    prior_strength: float = 1_000.0
    block_bytes: int = 4 << 20
    fan_out: int = FAN_OUT


def score_documents(
    docs: DataFrame, is_training: Column, model: NgramModel = NgramModel()
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score every row.

    Each text is tokenized into words, with A to Z lower-cased, plus one end token; an empty text
    has only the end token. The result has ``doc_id``, the training flag ``trains``, ``n_tokens``,
    the in-vocabulary token count ``n_known``, the training corpus size ``train_tokens``, and two
    log10 probabilities: ``base_score`` under the add-one unigram model and ``score`` under the
    automaton. Out-of-vocabulary words share the probability mass of a single word. Each row is
    counted and scored separately, even if its id is null or duplicated. Both scores are 0 if there
    are no training rows.
    """
    if model.order < 2:
        raise ValueError("A backoff model needs an order of at least 2")
    rows = select_id_and_text(docs, coalesce(is_training, lit(False)).alias("trains"))
    corpus_bytes = rows.agg(F.sum(octet_length("text") + 1)).first()[0]
    block_count = math.ceil((corpus_bytes or 1) / model.block_bytes)
    block_id = pmod(xxhash64("doc_id", "text"), lit(block_count))
    block_columns = {
        "block": block_id,
        "bytes": octet_length("text"),
        "text": _compress_text("text"),
    }
    blocks = rows.withColumns(block_columns).groupBy("block")
    output_schema = arrow_schema(SCORES_SCHEMA)

    def count_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ngrams = _extract_ngrams(block, model.order)
        return ngrams.keys, _training_counts(ngrams, np.array(block["trains"]))

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        ngrams = _extract_ngrams(block, model.order)
        totals = read_responses(responses)
        tokens = ngrams.ending_at[0][1:]
        offsets = lengths_to_offsets(ngrams.lengths)
        automaton = _build_automaton(ngrams, totals, model.prior_strength)
        columns = [
            block["doc_id"],
            block["trains"],
            ngrams.lengths,
            segment_sums(totals.counts[tokens] > 0, offsets, np.int64),
            np.full(len(block), totals.odd_total),
            segment_sums(np.log10(_add_one_smoothing(totals, tokens)), offsets),
            segment_sums(_score_tokens(automaton, tokens, model.order), offsets),
        ]
        return pa.table(columns, schema=output_schema)

    responses = count_in_corpus(blocks, block_count, count_block, model.fan_out)
    return blocks.cogroup(responses).applyInArrow(score_block, SCORES_SCHEMA)


def _compress_text(column_name: str) -> Column:
    """Compress text for the shuffle with Zstandard, a third smaller than Spark's default codec."""

    @arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        codec = pa.Codec("zstd")
        return pa.array(
            [codec.compress(text.as_buffer(), asbytes=True) for text in texts],
            pa.binary(),
        )

    return compress(column_name)


class Ngrams(NamedTuple):
    """The n-grams of a block's texts, concatenated into one token stream with a leading end token.

    An n-gram's id is its index in ``keys``. ``ending_at[k][p]`` is the id of the n-gram of
    ``k + 1`` tokens that ends at position ``p``, truncated if needed so that it starts no earlier
    than the end token preceding its text.
    """

    keys: np.ndarray
    ending_at: list[np.ndarray]
    lengths: np.ndarray


class Automaton(NamedTuple):
    """A backoff automaton whose state ids are n-gram ids. The last state is the empty history.

    ``arcs`` holds ``state * num_states + word``, sorted ascending. Weights are log10 probabilities.
    """

    arcs: np.ndarray
    targets: np.ndarray
    weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray


def _extract_ngrams(block: pa.Table, order: int) -> Ngrams:
    codec = pa.Codec("zstd")
    compressed = zip(block["text"].to_pylist(), block["bytes"].to_pylist())
    texts = pa.array(
        [codec.decompress(*entry, asbytes=True).lower() for entry in compressed],
        pa.binary(),
    )
    token_chunks, lengths = [[END_KEY]], []
    for rows in block_slices(texts):
        words = split_words(texts[rows])
        token_chunks.append(
            np.insert(words.hashes >> 1 | 1, words.offsets[1:], END_KEY)
        )
        lengths.append(np.diff(words.offsets) + 1)
    tokens = np.concatenate(token_chunks)
    lengths = np.concatenate(lengths)
    history_lengths = np.concatenate([[0], expand_segments(lengths)[1] + 1])
    keys_by_order = [tokens]
    for min_history in range(1, order):
        extended_keys = (
            mix64(np.roll(keys_by_order[-1], 1) * GOLDEN_GAMMA + tokens)
            & NGRAM_KEY_MASK
        )
        keys_by_order.append(
            np.where(history_lengths >= min_history, extended_keys, keys_by_order[-1])
        )
    keys, ngram_ids = np.unique(np.concatenate(keys_by_order), return_inverse=True)
    return Ngrams(keys, np.split(ngram_ids.astype(np.int32), order), lengths)


def _training_counts(ngrams: Ngrams, is_training: np.ndarray) -> np.ndarray:
    train_mask = np.concatenate([[False], np.repeat(is_training, ngrams.lengths)])
    counts = np.zeros(len(ngrams.keys), np.int64)
    lower_order_ids = -1
    for ngram_ids in ngrams.ending_at:
        counts += np.bincount(
            ngram_ids[train_mask & (ngram_ids != lower_order_ids)],
            minlength=len(counts),
        )
        lower_order_ids = ngram_ids
    return counts


def _add_one_smoothing(totals: CorpusTotals, words: np.ndarray) -> np.ndarray:
    return (totals.counts[words] + 1) / (totals.odd_total + totals.odd_keys + 1)


def _build_automaton(ngrams: Ngrams, totals: CorpusTotals, prior: float) -> Automaton:
    """Build the part of the corpus automaton reachable from a block, with one arc per n-gram."""
    counts = totals.counts
    words = ngrams.ending_at[0]
    root = len(ngrams.keys)
    arcs = np.full(root, -1)
    probabilities = np.zeros(root)
    targets = np.arange(root, dtype=np.int32)
    failure_targets = np.full(root + 1, root, np.int32)
    arcs[words] = np.int64(root) * (root + 1) + words
    probabilities[words] = _add_one_smoothing(totals, words)
    for length in range(2, len(ngrams.ending_at) + 1):
        lower_order_ids, ngram_ids = ngrams.ending_at[length - 2 : length]
        ends = np.flatnonzero((ngram_ids != lower_order_ids) & (counts[ngram_ids] > 0))
        seen = ngram_ids[ends]
        history = lower_order_ids[ends - 1]
        suffix = lower_order_ids[ends]
        word = words[ends]
        arcs[seen] = history * np.int64(root + 1) + word
        smoothed = counts[seen] + prior * probabilities[suffix]
        probabilities[seen] = smoothed / (counts[history] + prior)
        failure_targets[seen] = suffix
        # Each arc targets the longest history that is a state. Histories never cross an end token.
        is_state = (word != words[0]) & (length < len(ngrams.ending_at))
        targets[seen] = np.where(is_state, seen, targets[suffix])
    arc_ids = np.flatnonzero(arcs >= 0)
    arc_ids = arc_ids[np.argsort(arcs[arc_ids])]
    weights = np.log10(probabilities[arc_ids])
    failure_weights = np.log10(prior / (counts + prior))
    return Automaton(
        arcs[arc_ids], targets[arc_ids], weights, failure_targets, failure_weights
    )


def _score_tokens(automaton: Automaton, tokens: np.ndarray, order: int) -> np.ndarray:
    """Return each token's log10 probability from one left-to-right traversal of the automaton.

    The stream is split into vectorized lanes that advance in lockstep. A state depends only on the
    last ``order - 1`` tokens, so each lane warms up on that many to reach the correct start state.
    """
    num_states = len(automaton.failure_targets)
    warmup = order - 1
    lane_starts = np.arange(0, len(tokens), LANE_TOKENS)
    state = np.full(len(lane_starts), num_states - 1)
    scores = np.zeros((warmup + LANE_TOKENS, len(lane_starts)))
    for step, score in enumerate(scores):
        # Look up arcs in state order for better cache locality.
        word = tokens.take(lane_starts + step - warmup, mode="wrap")
        lanes = np.argsort(state)
        while len(lanes):
            arc_keys = state[lanes] * num_states + word[lanes]
            arc = np.searchsorted(automaton.arcs, arc_keys)
            has_arc = automaton.arcs[arc] == arc_keys
            matched_lanes = lanes[has_arc]
            arc = arc[has_arc]
            lanes = lanes[~has_arc]
            score[matched_lanes] += automaton.weights[arc]
            state[matched_lanes] = automaton.targets[arc]
            score[lanes] += automaton.failure_weights[state[lanes]]
            state[lanes] = automaton.failure_targets[state[lanes]]
    return scores[warmup:].T.ravel()[: len(tokens)]
