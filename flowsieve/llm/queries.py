"""Queries that run each corpus operator on a data directory with production settings.

The directory contains ``documents``, ``embeddings``, ``benchmark`` and ``labels``, each stored as
``<name>.parquet``. Every query returns one row per row of its input table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from flowsieve.llm.decontamination import find_leaks
from flowsieve.llm.embedding_dedup import find_near_duplicate_vectors
from flowsieve.llm.language_model import score_documents
from flowsieve.llm.minhash import MinHashConfig, near_duplicates
from flowsieve.llm.mixing import MixConfig, Source, plan_mix
from flowsieve.llm.pii import find_pii, fit_pii_model
from flowsieve.llm.pii_examples import generate_synthetic_examples
from flowsieve.llm.pii_patterns import RULES
from flowsieve.llm.quality import fit_classifier
from flowsieve.llm.repeated_spans import remove_repeated_spans
from flowsieve.llm.sharding import assign_shards
from flowsieve.llm.token_counts import attribute_tokens, load_vocabulary
from flowsieve.runtime import ensure_min_partitions

MIN_QUALITY = 0.7
TOXICITY_THRESHOLD = 0.7
SHARDS = 24


def cycling_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return {source: position % 3 + 1 for position, source in enumerate(sources)}


MIX = MixConfig(cycling_weights, share=1.0, max_epochs=3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Flag documents in the holdout fold, one of ``num_folds`` folds assigned by id hash."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document, without exposing the values.

    ``spans`` lists every detection as ``kind:start:end``. The per-kind counts and ``base_sha256``
    cover only pattern matches, and ``n_added`` counts the extra spans found by the model.
    """
    docs = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    model = fit_pii_model(generate_synthetic_examples(docs))
    kinds = lit(list(dict.fromkeys([*RULES, *model.kinds])))

    def format_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            text = concat_ws(":", span["kind"], span["start"], span["end"]).alias(
                "text"
            )
            return struct(array_position(kinds, span["kind"]), span["start"], text)

        return array_join(sort_array(transform(spans, to_sortable_entry))["text"], ",")

    def count_spans(spans: Column, kind: str) -> Column:
        return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")

    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return find_pii(docs, model).select(
        "doc_id",
        *(count_spans(pattern_spans, kind).alias(f"n_{kind}") for kind in RULES),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(pattern_spans)).cast("bigint").alias("n_added"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, verbatim or within a 10% edit distance."""
    docs = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    return find_leaks(docs, read_table(spark, data_dir, "benchmark"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model fit on 6/7 of the corpus."""
    scores = score_documents(read_table(spark, data_dir, "documents"), ~is_held_out(7))
    return scores.select(
        "doc_id", is_held_out(7), *scores.drop("doc_id", "trains").columns
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages that occur earlier in the corpus."""
    return remove_repeated_spans(
        ensure_min_partitions(read_table(spark, data_dir, "documents"))
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count (cosine similarity >= 0.95) and near-duplicate cluster."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def paragraph_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's BPE tokens, in total and per paragraph."""
    return attribute_tokens(
        ensure_min_partitions(read_table(spark, data_dir, "documents")),
        load_vocabulary(),
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.8 on four-word shingles."""
    docs = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    return near_duplicates(docs, MinHashConfig(shingle_words=4))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized data mix."""
    mix_plan = plan_mix(read_table(spark, data_dir, "documents"), MIX)
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, and add a checksum of each text.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard moves the
    split points.
    """
    docs = read_table(spark, data_dir, "documents")
    docs_with_checksum = docs.withColumn("text_crc32", crc32(coalesce("text", lit(""))))
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    columns = (
        "doc_id",
        "size",
        "text_crc32",
        balance_metric,
        "shard",
        "slot",
        grown_shard,
    )
    return assign_shards(docs_with_checksum, SHARDS).select(*columns)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 3/4 of the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    classifier = fit_classifier(docs, labels.filter(~is_held_out(4)))
    scored = ensure_min_partitions(docs).select(
        "doc_id", is_held_out(4), classifier.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))
