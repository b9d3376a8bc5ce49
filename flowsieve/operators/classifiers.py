"""Train classifiers on flows and use them to score flows.

A classifier is this package's ``Forest`` or ``Logistic``, or any MLlib estimator that predicts
``label`` from ``features``. The fitted model is a ``PipelineModel`` whose first stage prepares the
features, so it can be saved, loaded and applied to raw flows as a single unit.
"""

import math

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, xxhash64

from flowsieve.functions.arrays import string_array_literal
from flowsieve.functions.draws import DEFAULT_SEED
from flowsieve.functions.labels import attack_type, is_attack
from flowsieve.operators.features import FeatureSet, build_feature_table
from flowsieve.operators.forest import ForestModel
from flowsieve.operators.stages import (
    NO_EXAMPLES_MESSAGE,
    ArrayClassifier,
    PrepareFeatures,
)
from flowsieve.runtime import materialize, create_local_dataframe

MIN_TRAINING_ROWS_PER_TASK = 10_000
MAX_TRAINING_ROWS_PER_TASK = 1_000_000
DEFAULT_TRAINING_TASKS = 16

TOP_FEATURES = 20

SCREENING_TREES = 10
SCREENING_DEPTH = 10


def screening_forest(seed: int = DEFAULT_SEED) -> RandomForestClassifier:
    """Create a depth-limited random forest whose size is bounded for any training set."""
    return RandomForestClassifier(
        numTrees=SCREENING_TREES, maxDepth=SCREENING_DEPTH, seed=seed
    )


def _get_training_partition_count(row_count: int) -> int:
    """Return a small partition count that is independent of cluster size.

    Each training pass has a fixed per-task overhead (for a forest, one histogram per active node).
    """
    target_partitions = min(
        DEFAULT_TRAINING_TASKS, row_count / MIN_TRAINING_ROWS_PER_TASK
    )
    return math.ceil(max(target_partitions, row_count / MAX_TRAINING_ROWS_PER_TASK, 2))


def _build_feature_stage(features: FeatureSet, as_vector: bool) -> PrepareFeatures:
    return PrepareFeatures(
        names=features.names, divisors=features.divisors, asVector=as_vector
    )


def _fit_with_mllib(
    classifier: Estimator, examples: DataFrame, target_col: str, class_count: int
) -> Transformer:
    """Fit an MLlib estimator on a materialized, deterministically partitioned and sorted copy of
    the examples, because MLlib scans its input repeatedly and bootstraps by row position.
    """
    row_count = examples.count()
    if row_count == 0:
        raise ValueError(NO_EXAMPLES_MESSAGE)
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": class_count}}
    training_df = (
        examples.withColumn("place", xxhash64("row_id", "features"))
        .repartition(_get_training_partition_count(row_count), "place")
        .sortWithinPartitions("place")
        .select(
            array_to_vector(col("features")).alias("features"),
            col(target_col).cast("double").alias("label", metadata=label_metadata),
        )
    )
    return classifier.fit(materialize(training_df))


def fit(
    classifier: Estimator, examples: DataFrame, features: FeatureSet
) -> PipelineModel:
    """Fit a classifier on examples whose ``features`` column was built from this feature set."""
    if isinstance(classifier, ArrayClassifier):
        return PipelineModel(
            [_build_feature_stage(features, as_vector=False), classifier.fit(examples)]
        )
    model = _fit_with_mllib(classifier, examples, "is_attack", class_count=2)
    return PipelineModel([_build_feature_stage(features, as_vector=True), model])


def fit_detector(
    classifier: Estimator, flows: DataFrame, features: FeatureSet | None = None
) -> PipelineModel:
    """Train a binary attack/benign classifier, using all numeric columns by default."""
    features = features or FeatureSet.of(flows)
    return fit(classifier, build_feature_table(flows, features), features)


def _attack_probability(scored_df: DataFrame) -> Column:
    dtype = dict(scored_df.dtypes).get("probability")
    if dtype == "vector":
        return vector_to_array(col("probability"))[1]
    return col("probability") if dtype else lit(None).cast("double")


def score(model: PipelineModel, flows: DataFrame) -> DataFrame:
    """Add the attack ``probability`` (null if the model has none) and the ``flagged`` prediction.

    Labelled flows also get the ground-truth ``is_attack``, so they can be passed to ``metrics``.
    """
    scored_df = model.transform(flows)
    output_cols = {
        "probability": _attack_probability(scored_df),
        "flagged": col("prediction") == 1,
    }
    if "label" in flows.columns:
        output_cols["is_attack"] = is_attack()
    return scored_df.withColumns(output_cols).drop(
        *(set(scored_df.columns) - {*flows.columns, *output_cols})
    )


def fit_attack_type_classifier(
    attacks: DataFrame, classifier: Estimator | None = None, seed: int = DEFAULT_SEED
) -> PipelineModel:
    """Train a multiclass attack type classifier that adds a ``predicted_type`` column.

    All attacks are used for training, so even the rarest types are included.
    """
    attack_types = sorted(
        name for (name,) in attacks.select(attack_type()).distinct().collect()
    )
    if not attack_types:
        raise ValueError("There are no attacks to train on")
    features = FeatureSet.of(attacks)
    examples = attacks.select(
        "row_id",
        (array_position(string_array_literal(attack_types), attack_type()) - 1).alias(
            "type_index"
        ),
        features.values().alias("features"),
    )
    classifier = classifier or screening_forest(seed)
    model = _fit_with_mllib(
        classifier, examples, "type_index", max(len(attack_types), 2)
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=attack_types
    )
    return PipelineModel(
        [_build_feature_stage(features, as_vector=True), model, label_decoder]
    )


def top_features(
    spark: SparkSession, model: PipelineModel, top_n: int = TOP_FEATURES
) -> DataFrame | None:
    """Return the ``top_n`` features by importance, or None if the model is not tree-based."""
    final_stage = model.stages[-1]
    if isinstance(final_stage, ForestModel):
        importances = final_stage.importances()
    elif hasattr(final_stage, "featureImportances"):
        importances = final_stage.featureImportances.toArray()
    else:
        return None
    ranked = sorted(zip(-importances, model.stages[0].features.names))[:top_n]
    rows = [
        (rank, name, abs(neg_importance))
        for rank, (neg_importance, name) in enumerate(ranked, start=1)
    ]
    return create_local_dataframe(
        spark, rows, "place int, feature string, importance double"
    )
