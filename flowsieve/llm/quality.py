"""Document classification with supervised subword embeddings.

Word n-grams of up to three words and within-word character n-grams are hashed into an embedding
table. A document is represented by its mean embedding and classified with a softmax layer
(Joulin et al., "Bag of Tricks for Efficient Text Classification", EACL 2017). Word trigrams that
repeat within a text all share one embedding, so the model can learn repetition regardless of
content. Normalized words (lowercased, punctuation removed) use a separate range of the table.

The model is fitted by stochastic gradient descent on a bounded sample, with larger steps for
discriminative features. This lets it learn labels that depend on only a few words of a long text.
Scoring uses a fixed-size table and is a single pass over the corpus with no shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    octet_length,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from flowsieve.llm.arrays import GOLDEN_GAMMA, mix64, segment_sums
from flowsieve.llm.samples import sample_rows
from flowsieve.llm.texts import (
    Words,
    block_slices,
    code_points,
    select_id_and_text,
    is_space,
    split_words,
    sanitize_text,
)
from flowsieve.runtime import materialize

BUCKET_BITS = 18
# N-gram buckets come first, followed by an equal number of buckets for normalized words.
NGRAM_BUCKETS = 1 << BUCKET_BITS
BUCKETS = 2 * NGRAM_BUCKETS
CHARACTER_NGRAMS = (2, 3, 4)
# The 32-bit golden ratio constant, an odd multiplier that mixes a character into the high bits.
ROLLING_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Smoothing pseudocount added to each bucket's document frequency, split by class size.
PRIOR_TEXTS = 10
MIN_STEP_SCALE = 1e-6
# Upweight normalized words: each is outnumbered by its n-grams, which unrelated words also share.
PLAIN_WORD_STEP_SCALE = 64
UNLABELLED = -1

FeatureBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for fitting a classifier.

    Training uses a hash-based sample of at most ``max_examples`` whole documents, up to and
    including the one that reaches ``max_bytes``. Each of the SGD ``steps`` uses one document.
    """

    max_examples: int = 5_000
    max_bytes: int = 24 << 20
    dimensions: int = 8
    steps: int = 15_000
    learning_rate: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class Classifier:
    """A binary classifier with one embedding per hash bucket and a softmax output layer."""

    embeddings: np.ndarray
    output: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1. Texts with no words score 0.5."""
        return score_with_classifiers({"score": self}, text)["score"]


def score_with_classifiers(
    classifiers: Mapping[str, Classifier], text: Column | str = "text"
) -> Column:
    """Return a struct with each named classifier's ``score``, hashing each text only once."""
    names = list(classifiers)
    # Averaging commutes with the output layer, so tasks need only one weight per bucket.
    bucket_weights = [
        model.embeddings @ np.diff(model.output)[:, 0] for model in classifiers.values()
    ]

    @arrow_udf(StructType([StructField(name, DoubleType()) for name in names]))
    def probabilities(texts: pa.Array) -> pa.Array:
        log_odds = np.zeros((len(bucket_weights), len(texts)))
        feature_counts = np.zeros(len(texts))
        for rows in block_slices(texts):
            for buckets, offsets in _extract_features(texts[rows]):
                feature_counts[rows] += np.diff(offsets)
                for totals, weights in zip(log_odds, bucket_weights):
                    totals[rows] += segment_sums(
                        weights.take(buckets), offsets, np.float64
                    )
        mean_log_odds = log_odds / np.maximum(feature_counts, 1)
        return pa.StructArray.from_arrays(
            list((1 + np.tanh(mean_log_odds / 2)) / 2), names
        )

    return probabilities(sanitize_text(text))


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> Classifier:
    """Fit a classifier for the binary ``label_col`` of ``labels`` using only the text of ``docs``.

    Labels that are null, are neither 0 nor 1, or match no document are ignored, and duplicates
    count once. With no training examples, every text scores 0.5.
    """
    return fit_classifiers(docs, labels, [label_col], training)[label_col]


def fit_classifiers(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    training: TrainingConfig = TrainingConfig(),
) -> dict[str, Classifier]:
    """Like ``fit_classifier`` for multiple columns, sharing one sample of rows with any label."""
    sample = _sample_training_data(docs, labels, label_cols, training)
    bags = _build_feature_bags(sample["text"])
    classifiers = {}
    label_matrix = (
        np.array(sample["label"].to_pylist(), int).reshape(-1, len(label_cols)).T
    )
    for name, values in zip(label_cols, label_matrix):
        labelled = np.flatnonzero(values != UNLABELLED)
        classifiers[name] = _fit_sgd(
            [bags[row] for row in labelled], values[labelled], training
        )
    return classifiers


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    training: TrainingConfig,
) -> pa.Table:
    docs = select_id_and_text(docs)
    values = (col(name).cast("double") for name in label_cols)
    label = array(
        [
            when(value == 0, 0).when(value == 1, 1).otherwise(UNLABELLED)
            for value in values
        ]
    )
    valid_labels = labels.select("doc_id", label.alias("label")).filter(
        array_max("label") > UNLABELLED
    )
    valid_labels = materialize(
        valid_labels.distinct().join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    sampled_labels = sample_rows(
        valid_labels, struct("doc_id", "label"), training.max_examples, training.seed
    )
    examples = docs.join(broadcast(sampled_labels), "doc_id").distinct()
    examples = materialize(examples.withColumn("example", xxhash64("*")))
    size = col("size")
    sort_cols = ["draw", "example"]
    within_budget = (
        examples.select(*sort_cols, octet_length("text").alias("size"))
        .orderBy(sort_cols)
        .limit(training.max_examples)
        .select(
            "example",
            (F.sum(size).over(Window.orderBy(sort_cols)) - size).alias("bytes_before"),
        )
        .filter(col("bytes_before") < training.max_bytes)
    )
    sample = examples.join(broadcast(within_budget), "example").orderBy("example")
    return sample.select("text", "label").toArrow()


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a flat array of bucket indices and per-text offsets for each feature type."""
    words = split_words(texts)
    bigrams = _extend_ngrams(words.hashes, words)
    for hashes in (
        words.hashes,
        bigrams,
        _mark_repeats(_extend_ngrams(bigrams, words), words.offsets),
    ):
        yield (hashes % NGRAM_BUCKETS).view(np.int64), words.offsets
    normalized = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), "[[:punct:]]+", " ")
    )
    yield (normalized.hashes % NGRAM_BUCKETS).view(
        np.int64
    ) + NGRAM_BUCKETS, normalized.offsets

    # Spaces mark word boundaries and may appear only at the start or end of an n-gram.
    characters, offsets = code_points([f" {text} " for text in texts.to_pylist()])
    in_word = ~is_space(characters)
    characters = np.where(in_word, characters, np.uint32(ord(" ")))
    hashes = characters * ROLLING_HASH_MULTIPLIER
    valid = in_word[:-1] | in_word[1:]
    for length in range(2, max(CHARACTER_NGRAMS) + 1):
        hashes = (hashes[:-1] ^ characters[length - 1 :]) * ROLLING_HASH_MULTIPLIER
        if length in CHARACTER_NGRAMS:
            starts = np.flatnonzero(valid)
            yield hashes.take(starts) >> 32 - BUCKET_BITS, np.searchsorted(
                starts, offsets
            )
        valid = (valid & in_word[length - 1 :])[:-1]


def _extend_ngrams(ngrams: np.ndarray, words: Words) -> np.ndarray:
    """Compute the (n+1)-gram hashes ending at each word from the word n-gram hashes."""
    previous = np.concatenate([np.zeros(1, np.uint64), ngrams])
    previous[words.offsets] = 0
    return mix64(previous[:-1] * GOLDEN_GAMMA + words.hashes)


def _mark_repeats(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Zero all but the first occurrence of each hash within a text, without preserving order."""
    rows = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    hashes = np.sort(rows << 40 | hashes >> 24)
    hashes[1:][hashes[1:] == hashes[:-1]] = 0
    return hashes


def _build_feature_bags(texts: pa.ChunkedArray) -> list[FeatureBag]:
    """Return each text's distinct buckets and their relative frequencies.

    The bags are views of two large arrays, whose memory is returned to the OS when freed, unlike
    that of many small arrays.
    """
    capacity = (len(CHARACTER_NGRAMS) + 4) * pc.sum(
        pc.binary_length(texts), min_count=0
    ).as_py()
    buckets = np.empty(capacity, np.int32)
    frequencies = np.empty(capacity, np.float32)
    bags = []
    offset = 0
    for text in texts:
        features = np.concatenate(
            [
                indices.astype(np.int32)
                for indices, _ in _extract_features(pa.array([text]))
            ]
        )
        distinct, counts = np.unique(features, return_counts=True)
        segment = slice(offset, offset + len(distinct))
        buckets[segment], frequencies[segment], offset = (
            distinct,
            counts / max(len(features), 1),
            segment.stop,
        )
        bags.append((buckets[segment], frequencies[segment]))
    return bags


def _compute_step_scales(
    bags: Sequence[FeatureBag], labels: Sequence[int]
) -> np.ndarray:
    """Compute each bucket's relative step size from its squared log-count ratio between classes.

    This has the effect of the feature scaling in Wang and Manning, "Baselines and Bigrams", ACL
    2012, while still representing a document as the unweighted mean of its embeddings.
    """
    doc_counts = np.zeros((2, BUCKETS), np.float32)
    for (buckets, _), label in zip(bags, labels):
        doc_counts[label, buckets] += 1
    totals = doc_counts.sum(axis=1, keepdims=True) + 1
    log_rates = np.log(doc_counts / totals + PRIOR_TEXTS / totals.sum())
    step_scales = (log_rates[1] - log_rates[0]) ** 2 + MIN_STEP_SCALE
    step_scales[NGRAM_BUCKETS:] *= PLAIN_WORD_STEP_SCALE
    return step_scales


def _fit_sgd(
    bags: Sequence[FeatureBag], labels: Sequence[int], training: TrainingConfig
) -> Classifier:
    """Minimize softmax cross-entropy with SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(training.seed)
    step_scales = _compute_step_scales(bags, labels)
    embeddings = np.zeros((BUCKETS, training.dimensions), np.float32)
    output_weights = rng.normal(size=(training.dimensions, 2)).astype(np.float32)
    examples = [row for row, (buckets, _) in enumerate(bags) if len(buckets)]
    epochs = -(-training.steps // len(examples)) if examples else 0
    training_order = [row for _ in range(epochs) for row in rng.permutation(examples)]
    for step, row in enumerate(training_order[: training.steps]):
        buckets, frequencies = bags[row]
        vectors = embeddings.take(buckets, axis=0)
        doc_vector = frequencies @ vectors
        logits = doc_vector @ output_weights
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[row]] -= 1
        error *= training.learning_rate * (1 - step / training.steps)
        # Normalize the update so the change in the mean embedding is independent of text length.
        update_weights = frequencies * step_scales.take(buckets)
        embeddings[buckets] = vectors - np.outer(
            update_weights / (update_weights @ frequencies), output_weights @ error
        )
        output_weights -= np.outer(doc_vector, error) / (1 + doc_vector @ doc_vector)
    return Classifier(embeddings, output_weights)
