"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the output of the previous stage, and the data directory that
contains ``labels`` and ``benchmark``. Every stage but the last returns its input columns,
including any extra ones. See each stage's operator for how it handles null and empty texts,
duplicate rows and empty tables.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from flowsieve.llm.decontamination import drop_contaminated
from flowsieve.llm.minhash import drop_near_duplicates
from flowsieve.llm.mixing import mix_sources
from flowsieve.llm.quality import fit_classifiers, score_with_classifiers
from flowsieve.llm.queries import (
    MIN_QUALITY,
    MIX,
    SHARDS,
    TOXICITY_THRESHOLD,
    read_table,
)
from flowsieve.llm.sharding import assign_shards, write_shards
from flowsieve.runtime import new_scratch_path, ensure_min_partitions
from flowsieve.session import build_session

LABELS = ("quality", "toxic")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit one classifier per label and keep the high-quality, non-toxic documents.

    Texts without words are dropped. If no document has a quality label, all rows are dropped.
    If no document is labelled toxic, none is classified as toxic.
    """
    scores = score_with_classifiers(
        fit_classifiers(docs, read_table(spark, sf_dir, "labels"), LABELS)
    )
    return ensure_min_partitions(docs).filter(
        (scores["quality"] >= MIN_QUALITY) & (scores["toxic"] < TOXICITY_THRESHOLD)
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping one lowest-id row per cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id.

    At most one copy per source is truncated to fit the budget, so ``n_chars`` is recomputed.
    """
    return mix_sources(docs, MIX).withColumn("n_chars", length("text").cast("bigint"))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to shards, adding ``size`` in bytes, ``shard`` and ``slot`` within the shard."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_copy),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a data folder and write its shards."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("shards_dir", help="new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(run(build_session(), args.data_dir), args.shards_dir)


if __name__ == "__main__":
    main()
