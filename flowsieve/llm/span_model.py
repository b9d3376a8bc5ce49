"""A semi-Markov conditional random field (CRF) over token segments.

A labelling segments a text into single outside tokens and entities of bounded length. Its score is
the sum of the entities' span-level feature weights and the transitions between adjacent labels
(Sarawagi and Cohen, "Semi-Markov Conditional Random Fields for Information Extraction", NIPS 2004).

Outside is the reference label: its score and transition weights are fixed at 0, without loss of
generality because each entity kind has a bias. Only regions with a high-scoring candidate therefore
need decoding.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from flowsieve.llm.pii_patterns import Span
from flowsieve.llm.span_features import FEATURE_BUCKETS, MAX_TOKENS, Tokens

BATCH_TEXTS = 64
LEARNING_RATE = 0.4
WEIGHT_DECAY = 1e-3
IMPOSSIBLE_SCORE = -1e4


@dataclass(frozen=True)
class SpanModel:
    """Feature weights per entity kind, and transition weights between adjacent entities."""

    kinds: Sequence[str]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the entities in the highest-scoring labelling of each text."""
        tokens, candidates = Tokens(texts), []
        # Prune segments below this score: no neighbours can make them part of the best labelling.
        min_score = -2 * self.transitions.max(initial=0)
        for length in range(1, MAX_TOKENS + 1):
            starts = tokens.candidates(length)
            scores = sum(
                self.weights[buckets] for buckets in tokens.features(starts, length)
            )
            segment_idx, kind_idx = np.nonzero(scores > min_score)
            columns = (
                starts[segment_idx] + length,
                starts[segment_idx],
                kind_idx,
                scores[segment_idx, kind_idx],
            )
            candidates += zip(*(column.tolist() for column in columns))
        spans = [[] for _ in texts]
        for starts, end, kind_idx in viterbi_decode(candidates, self.transitions):
            char_start = int(tokens.starts[starts])
            char_end = int(tokens.ends[end - 1])
            spans[tokens.rows[starts]].append(
                Span(self.kinds[kind_idx], char_start, char_end)
            )
        return spans


def viterbi_decode(
    segments: list[tuple], transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Run Viterbi over ``(end, start, kind, score)`` segments and return the best path.

    The result is a list of ``(start, end, kind)`` tuples. Internally, path 0 is empty and path
    ``i`` is the best path ending with segment ``i``.
    """
    segments = [(-1, -1, -1, 0.0), *sorted(segments)]
    ends = np.array([end for end, *_ in segments])
    path_scores = [0.0]
    backpointers = [0]
    best_paths = [0]
    for path, (_, start, kind, score) in enumerate(segments[1:], start=1):
        adjacent_start, adjacent_end = ends.searchsorted([start, start + 1])
        predecessors = [
            (
                path_scores[best_paths[adjacent_start - 1]],
                best_paths[adjacent_start - 1],
            )
        ]
        predecessors += [
            (path_scores[i] + transitions[segments[i][2], kind], i)
            for i in range(adjacent_start, adjacent_end)
        ]
        prev_score, prev_path = max(predecessors)
        path_scores.append(prev_score + score)
        backpointers.append(prev_path)
        best_paths.append(
            path if path_scores[path] > path_scores[best_paths[-1]] else best_paths[-1]
        )
    decoded, path = [], best_paths[-1]
    while path:
        end, start, kind, _ = segments[path]
        decoded.append((start, end, kind))
        path = backpointers[path]
    return decoded[::-1]


def fit_span_model(
    texts: Sequence[str],
    spans: Sequence[Sequence[Span]],
    epochs: int = 3,
    seed: int = 42,
) -> SpanModel:
    """Fit the model by maximising conditional likelihood with mini-batch Adagrad.

    Labelled spans that are not candidate segments are treated as outside.
    """
    kinds = sorted({span.kind for text_spans in spans for span in text_spans})
    model = SpanModel(
        kinds, np.zeros((FEATURE_BUCKETS, len(kinds))), np.zeros((len(kinds),) * 2)
    )
    batch_slices = [
        slice(start, start + BATCH_TEXTS) for start in range(0, len(texts), BATCH_TEXTS)
    ]
    batches = [
        _build_lattice(texts[batch_slice], spans[batch_slice], kinds)
        for batch_slice in batch_slices
    ]
    accumulators = np.full_like(model.weights, 1e-2), np.full_like(
        model.transitions, 1e-2
    )
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for batch in (batches[i] for i in rng.permutation(len(batches))):
            param_groups = zip(
                (model.weights, model.transitions),
                accumulators,
                (batch.buckets, slice(None)),
            )
            for (weights, accumulator, rows), gradient in zip(
                param_groups, _gradients(model, batch)
            ):
                gradient += WEIGHT_DECAY * weights[rows]
                accumulator[rows] += gradient**2
                weights[rows] -= LEARNING_RATE * gradient / np.sqrt(accumulator[rows])
    return SpanModel(kinds, model.weights.astype(np.float32), model.transitions)


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginals and expected transition counts with forward-backward.

    ``scores[start token, length - 1, text, label]`` is ``IMPOSSIBLE_SCORE`` for invalid segments.
    """
    num_tokens, max_length, num_texts, num_labels = scores.shape
    # Log-space forward (alpha) and backward (beta) scores at each position, indexed by the label
    # of the segment that starts there (*_start) or ends there (*_end).
    alpha_start, alpha_end, beta_start, beta_end = np.full(
        (4, num_tokens + max_length + 1, num_texts, num_labels), IMPOSSIBLE_SCORE
    )
    alpha_start[0], beta_end[num_tokens] = 0, 0
    for end in range(1, num_tokens + 1):
        length_idx = np.arange(min(max_length, end))
        alpha_end[end] = _logsumexp(
            alpha_start[end - length_idx - 1]
            + scores[end - length_idx - 1, length_idx],
            0,
        )
        alpha_start[end] = _logsumexp(alpha_end[end][:, :, None] + transitions, 1)
    log_partition = _logsumexp(alpha_end[num_tokens], 1)[:, None]
    marginals = np.empty_like(scores)
    for start in reversed(range(num_tokens)):
        suffix_scores = scores[start] + beta_end[start + 1 : start + max_length + 1]
        marginals[start] = np.exp(alpha_start[start] + suffix_scores - log_partition)
        beta_start[start] = _logsumexp(suffix_scores, 0)
        beta_end[start] = _logsumexp(transitions + beta_start[start][:, None, :], 2)
    transition_log_probs = (
        alpha_end[:num_tokens, :, :, None]
        + transitions
        + (beta_start[:num_tokens] - log_partition)[:, :, None, :]
    )
    return marginals, np.exp(transition_log_probs).sum(axis=(0, 1))


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_value = values.max(axis, keepdims=True)
    return np.log(np.exp(values - max_value).sum(axis)) + max_value.squeeze(axis)


class Lattice(NamedTuple):
    """A batch's candidate segments, with their score array indices, features and true labels.

    ``features`` holds indices into ``buckets``, the distinct feature buckets in the batch.
    """

    places: tuple[np.ndarray, np.ndarray, np.ndarray]
    buckets: np.ndarray
    features: np.ndarray
    true_segments: np.ndarray
    true_transitions: np.ndarray


def _build_lattice(
    texts: Sequence[str], spans: Sequence[Sequence[Span]], kinds: list[str]
) -> Lattice:
    tokens = Tokens(texts)
    starts_by_length = [
        tokens.candidates(length) for length in range(1, MAX_TOKENS + 1)
    ]
    features = np.hstack(
        [
            tokens.features(starts, length_idx + 1)
            for length_idx, starts in enumerate(starts_by_length)
        ]
    )
    starts = np.concatenate(starts_by_length)
    length_idx = np.repeat(np.arange(MAX_TOKENS), list(map(len, starts_by_length)))
    rows = tokens.rows[starts]
    char_starts = tokens.starts[starts]
    char_ends = tokens.ends[starts + length_idx]
    true_segments = np.zeros((len(starts), len(kinds)), bool)
    for row, text_spans in enumerate(spans):
        for kind, start, end in text_spans:
            is_match = (rows == row) & (char_starts == start) & (char_ends == end)
            true_segments[is_match, kinds.index(kind)] = True
    entity_idx, kind = np.nonzero(true_segments)
    prev_idx, next_idx = np.nonzero(
        (starts + length_idx + 1)[entity_idx, None] == starts[entity_idx]
    )
    true_transitions = np.zeros((len(kinds), len(kinds)))
    np.add.at(true_transitions, (kind[prev_idx], kind[next_idx]), 1)
    buckets, features = np.unique(features, return_inverse=True)
    score_indices = starts - np.searchsorted(tokens.rows, rows), length_idx, rows
    return Lattice(
        score_indices,
        buckets,
        features.astype(np.int32),
        true_segments,
        true_transitions,
    )


def _gradients(model: SpanModel, batch: Lattice) -> tuple[np.ndarray, np.ndarray]:
    """Compute a batch's feature and transition gradients as expected minus observed counts."""
    starts, length_idx, rows = batch.places
    num_tokens = (starts + length_idx).max(initial=0) + 1
    num_texts = rows.max(initial=0) + 1
    scores = np.full(
        (num_tokens, MAX_TOKENS, num_texts, len(model.kinds) + 1), IMPOSSIBLE_SCORE
    )
    scores[:, 0, :, -1] = 0
    weights = model.weights[batch.buckets]
    scores[starts, length_idx, rows, :-1] = sum(
        weights[feature] for feature in batch.features
    )
    marginals, expected_transitions = compute_marginals(
        scores, np.pad(model.transitions, (0, 1))
    )
    gradient = np.zeros_like(weights)
    for kind_idx, errors in enumerate(
        (marginals[starts, length_idx, rows, :-1] - batch.true_segments).T
    ):
        gradient[:, kind_idx] = sum(
            np.bincount(feature, errors, len(weights)) for feature in batch.features
        )
    return gradient, expected_transitions[:-1, :-1] - batch.true_transitions
