"""Top-N ranking within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

DEFAULT_TOP_N = 15


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    places: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top ``places`` rows of each group, with their 1-based rank in ``place``.

    Spark applies limits of up to 1,000 in each task before the shuffle, so a skewed group
    shuffles at most ``places`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= places)
