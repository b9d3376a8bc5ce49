"""Weighted source mixing with an exact word budget per source.

Each document gets a pseudorandom hash key, and each source is partitioned into key ranges. The
prefix sum of word counts is computed in two stages: over the range totals, then with a window
within each range. No task has to sort an entire source, regardless of its size.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    split,
    struct,
    when,
    xxhash64,
)

from flowsieve.llm.texts import NON_SPACE, SPACE, word_count
from flowsieve.runtime import materialize, create_local_dataframe, get_parallelism

MAX_SOURCES = 100_000
RANGES_PER_TASK = 4

Source = str | None
Weights = Mapping[Source, float]


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weights`` is a mapping of sources to weights, or a callable that builds one from the list of
    all sources, sorted by code point with null last. Sources without a weight are excluded. The mix
    targets ``share`` times the corpus word count, using each source at most ``max_epochs`` times.
    """

    weights: Weights | Callable[[Sequence[Source]], Weights]
    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 42

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, Fraction]:
        """Return target words per source, redistributing capped sources' shortfall by weight."""
        sources = sorted(sizes, key=lambda source: (source is None, source))
        raw_weights = self.weights(sources) if callable(self.weights) else self.weights
        weights = {
            source: Fraction(raw_weights[source])
            for source in sources
            if raw_weights.get(source, 0) > 0
        }
        remaining_words = Fraction(self.share) * sum(sizes.values())
        remaining_weight = sum(weights.values())
        targets = dict.fromkeys(sources, Fraction(0))
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            cap = Fraction(self.max_epochs) * sizes[source]
            targets[source] = min(
                cap, remaining_words * weights[source] / remaining_weight
            )
            remaining_words = remaining_words - targets[source]
            remaining_weight = remaining_weight - weights[source]
        return targets


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampling plan: each row's ``doc_id``, word count (``size``), sampled word count
    (``taken``) and ``source``, along with that source's ``source_size`` and ``target``.

    Each source contributes its target, rounded to a whole word: as many full epochs as fit, then
    documents in key order, with the last one truncated. The result depends only on the rows and the
    seed. Each row is a separate document, even with a null or duplicate id, and null is a valid
    source. Raises ``ValueError`` if there are more than ``MAX_SOURCES`` sources.
    """
    plan = _build_plan(docs, col("doc_id"), config).withColumnRenamed("cargo", "doc_id")
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix described by ``plan_mix``, repeating rows as planned and keeping all columns.

    For each source, the copy that crosses the budget is truncated at a word boundary. Documents
    with no words are dropped.
    """
    size = col("size")
    sampled_words = col("taken")
    row = col("cargo")
    plan = _build_plan(docs, struct("*"), config).filter(sampled_words > 0)
    copies = plan.withColumn("words", explode(sequence(sampled_words, lit(1), -size)))
    tokens = split(row["text"], f"(?<={NON_SPACE})(?={SPACE})")
    truncated = array_join(F.slice(tokens, 1, col("words").cast("int")), "")
    text = when(col("words") < size, truncated).otherwise(row["text"])
    return copies.select(row.withField("text", text).alias("row")).select("row.*")


def _build_plan(docs: DataFrame, payload: Column, config: MixConfig) -> DataFrame:
    """Compute the words to sample per row, shuffling only ``payload`` and the planning columns."""
    key = shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", "text"), 1)
    range_bits = (RANGES_PER_TASK * get_parallelism(docs.sparkSession)).bit_length()
    rows = docs.select(
        payload.alias("cargo"),
        col("source").cast("string").alias("source"),
        word_count().alias("size"),
        key.alias("key"),
        shiftright(key, 63 - range_bits).alias("range"),
    )
    range_totals = materialize(
        rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    )
    budgets = broadcast(_compute_source_budgets(range_totals, config))
    same_source = col("source").eqNullSafe(col("name"))

    source_window = Window.partitionBy("number").orderBy("range")
    range_starts = range_totals.join(budgets, same_source).select(
        "number",
        "range",
        (F.sum("words").over(source_window) - col("words")).alias("range_start"),
    )
    range_window = (
        Window.partitionBy("number", "range")
        .orderBy("key", "size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    size = col("size")
    words_before = col("range_start") + F.sum(size).over(range_window) - size
    partial_epoch_words = least(size, greatest(col("remainder") - words_before, lit(0)))
    joined = rows.join(budgets, same_source).join(
        range_starts.hint("merge"), ["number", "range"]
    )
    return joined.withColumn("taken", col("epochs") * size + partial_epoch_words)


def _compute_source_budgets(range_totals: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target and split it into full ``epochs`` and a word ``remainder``."""
    sizes = dict(
        range_totals.groupBy("source")
        .agg(F.sum("words"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"A mix can weigh at most {MAX_SOURCES} sources")
    budgets = [
        (
            source_id,
            name,
            sizes[name],
            float(target),
            *divmod(round(target), sizes[name] or 1),
        )
        for source_id, (name, target) in enumerate(config.targets(sizes).items())
    ]
    schema = "number int, name string, source_size long, target double, epochs long, remainder long"
    return create_local_dataframe(range_totals.sparkSession, budgets, schema)
