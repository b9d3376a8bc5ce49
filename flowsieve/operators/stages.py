"""Shared base classes and helpers for this package's MLlib pipeline stages."""

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from flowsieve.operators.features import FeatureSet

ALERT_THRESHOLD = 0.5
NO_EXAMPLES_MESSAGE = "There are no flows to train on"


def stage_param(name: str, doc: str, converter) -> Param:
    """Declare a parameter in a stage's class body."""
    return Param(Params._dummy(), name, doc, converter)


class PersistableStage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Base transformer that stores all state in params, so it is saved and loaded with its pipeline."""

    def __init__(self, **params) -> None:
        super().__init__()
        self._set(**params)


class ArrayClassifier(Estimator):
    """Base for dataclass estimators that fit on ``build_feature_table`` output without vector conversion."""

    def __post_init__(self) -> None:
        super().__init__()


def with_prediction(df: DataFrame, attack_probability: Column) -> DataFrame:
    """Add the attack ``probability`` and the thresholded 0/1 ``prediction``."""
    prediction = (col("probability") > ALERT_THRESHOLD).cast("double")
    return df.withColumn("probability", attack_probability).withColumn(
        "prediction", prediction
    )


class PrepareFeatures(PersistableStage):
    """Imputes, scales and assembles flow columns into ``features``, as in training."""

    names = stage_param(
        "names", "the feature columns, in order", TypeConverters.toListString
    )
    divisors = stage_param(
        "divisors", "what each is divided by", TypeConverters.toListFloat
    )
    asVector = stage_param(
        "asVector", "whether MLlib reads them next", TypeConverters.toBoolean
    )

    @property
    def features(self) -> FeatureSet:
        return FeatureSet(
            tuple(self.getOrDefault("names")), tuple(self.getOrDefault("divisors"))
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = self.features.values()
        as_vector = self.getOrDefault("asVector")
        return dataset.withColumn(
            "features", array_to_vector(values) if as_vector else values
        )
