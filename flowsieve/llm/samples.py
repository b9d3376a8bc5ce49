"""Bounded-size sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from flowsieve.functions.draws import random_fraction


def sample_rows(df: DataFrame, key: Column, sample_size: int, seed: int) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest ``draw``, a hash of ``key`` between 0 and 1.

    Rows are prefiltered to about twice the sample size so that each task does not have to send
    ``sample_size`` rows.
    """
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    hashed_df = df.withColumn("draw", random_fraction(key, "training sample", seed))
    return hashed_df.filter(col("draw") < fraction).orderBy("draw").limit(sample_size)
