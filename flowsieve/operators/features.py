"""Select, impute, scale and profile numeric features."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    isnan,
    lit,
    posexplode_outer,
    when,
)
from pyspark.sql.types import BooleanType, NumericType

from flowsieve.functions.arrays import without_whole_stage_codegen, string_array_literal
from flowsieve.functions.labels import CLASSES, is_attack
from flowsieve.functions.names import quoted
from flowsieve.functions.numbers import (
    finite_or_null,
    is_finite,
    is_finite_sql,
    population_stddev,
)
from flowsieve.runtime import create_local_dataframe

# Numerically encoded categories. They are used as features but never scaled.
CATEGORICAL_COLUMNS = ("protocol",)

_NON_FEATURE_COLUMNS = ("row_id", "label", "timestamp")


def unpivot_features(flows: DataFrame, names: Sequence[str], *keys: str) -> DataFrame:
    """Unpivot to one row per flow and feature, with its ``position`` in ``names`` and ``value``.

    One small aggregation in long format is faster than hundreds of per-column aggregates.
    """
    values_sql = ", ".join(f"double({quoted(name)})" for name in names)
    arrays_df = flows.select(
        *keys, without_whole_stage_codegen(expr(f"array({values_sql})")).alias("values")
    )
    # posexplode_outer avoids an inferred empty-array filter, which would build each array twice.
    return arrays_df.select(
        *keys, posexplode_outer("values").alias("position", "value")
    )


@dataclass(frozen=True)
class FeatureSet:
    """A model's ordered input columns and their scaling divisors."""

    names: tuple[str, ...]
    divisors: tuple[float, ...]

    @classmethod
    def named(cls, names: Sequence[str]) -> "FeatureSet":
        """Create an unscaled feature set from column names."""
        if not names:
            raise ValueError("There are no numeric columns to use as features")
        return cls(tuple(names), (1.0,) * len(names))

    @classmethod
    def of(cls, flows: DataFrame, id_like: Collection[str] = ()) -> "FeatureSet":
        """Create a feature set from all numeric and boolean columns, excluding identifiers."""
        return cls.named(
            [
                field.name
                for field in flows.schema
                if isinstance(field.dataType, (NumericType, BooleanType))
                and field.name not in (*_NON_FEATURE_COLUMNS, *id_like)
            ]
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> "FeatureSet":
        """Load a feature set from a DataFrame produced by ``to_frame``."""
        _, names, divisors = zip(
            *sorted(df.select("position", "feature", "divisor").collect())
        )
        return cls(names, divisors)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, so the scaling can be saved and applied to other flows."""
        rows = list(zip(range(len(self.names)), self.names, self.divisors))
        return create_local_dataframe(
            spark, rows, "position int, feature string, divisor double"
        )

    def values(self) -> Column:
        """Return the scaled features as an array, imputing 0 for null, NaN and infinities."""
        value_exprs = (f"double({quoted(name)})" for name in self.names)
        scaled_sql = ", ".join(
            f"if({is_finite_sql(value)}, {value} / {divisor!r}D, 0D)"
            for value, divisor in zip(value_exprs, self.divisors)
        )
        return without_whole_stage_codegen(expr(f"array({scaled_sql})"))

    def scaled_to(
        self, flows: DataFrame, categorical_cols: Collection[str] = CATEGORICAL_COLUMNS
    ) -> "FeatureSet":
        """Scale each feature by its population standard deviation in ``flows``, without centring.

        Constant and categorical columns are left unscaled. MLlib's scaler is avoided because it
        uses the sample standard deviation and zeroes out constant columns.
        """
        imputed = coalesce(finite_or_null(col("value")), lit(0.0))
        stddevs = dict(
            unpivot_features(flows, self.names)
            .groupBy("position")
            .agg(finite_or_null(population_stddev(imputed)))
            .collect()
        )
        divisors = (
            1.0 if name in categorical_cols else stddevs.get(position) or 1.0
            for position, name in enumerate(self.names)
        )
        return FeatureSet(self.names, tuple(divisors))

    def with_last(self, trailing_cols: Collection[str]) -> "FeatureSet":
        """Return a copy with the given features moved to the end."""
        reordered = sorted(
            zip(self.names, self.divisors),
            key=lambda feature: feature[0] in trailing_cols,
        )
        return FeatureSet(*zip(*reordered))


def fit_scaling(
    flows: DataFrame,
    id_like: Collection[str] = (),
    categorical_cols: Collection[str] = CATEGORICAL_COLUMNS,
) -> FeatureSet:
    """Return the numeric features scaled to unit variance, followed by the categorical features."""
    return (
        FeatureSet.of(flows, id_like)
        .scaled_to(flows, categorical_cols)
        .with_last(categorical_cols)
    )


def build_feature_table(flows: DataFrame, features: FeatureSet) -> DataFrame:
    """Build training examples: ``row_id``, the 0/1 ``is_attack`` target and ``features`` array."""
    return flows.select(
        "row_id",
        is_attack().cast("int").alias("is_attack"),
        features.values().alias("features"),
    )


def get_feature_name(names: Sequence[str], position: Column | str) -> Column:
    """Return the feature name at a zero-based position."""
    return get(string_array_literal(names), position)


def profile_features(
    flows: DataFrame,
    id_like: Collection[str] = (),
    categorical_cols: Collection[str] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Compute null, NaN and infinity counts and finite-value statistics per class and feature."""
    names = FeatureSet.of(flows, id_like).names
    value = col("value")
    finite_value = finite_or_null(value)
    profile_df = (
        unpivot_features(flows.withColumn("is_attack", is_attack()), names, "is_attack")
        .groupBy("is_attack", "position")
        .agg(
            count_if(value.isNull()).alias("null_count"),
            count_if(isnan(value)).alias("nan_count"),
            count_if(~is_finite(value) & ~isnan(value)).alias("infinite_count"),
            count(finite_value).alias("finite_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            avg(finite_value).alias("mean_value"),
            population_stddev(finite_value).alias("std_value"),
        )
    )
    feature_name = get_feature_name(names, "position")
    role = when(feature_name.isin(*categorical_cols), "categorical").otherwise(
        "numeric"
    )
    return profile_df.select(
        CLASSES.name(col("is_attack")).alias("label"),
        feature_name.alias("feature"),
        role.alias("feature_role"),
        *profile_df.columns[2:],
    )
