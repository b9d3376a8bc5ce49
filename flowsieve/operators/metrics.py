"""Evaluation metrics for multiple binary classifiers at once.

The input is a DataFrame of scores with the boolean columns ``is_attack`` and ``flagged`` and an
attack ``probability``. ``group_cols`` lists the columns to group by, such as classifier, day or
variant; if empty, all scores form one group. MLlib's evaluators would need one job per classifier.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    every,
    explode,
    explode_outer,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    rint,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from flowsieve.functions.arrays import double_array_literal
from flowsieve.functions.labels import CLASSES, ClassNames, attack_type, is_attack
from flowsieve.functions.numbers import finite_or_null, is_finite, ratio_or_zero
from flowsieve.operators.joins import join_large_lookup
from flowsieve.operators.ranking import top_n_per_group

# The cells of a confusion matrix, as (is_attack, flagged).
OUTCOMES = {
    "true_positives": (True, True),
    "false_positives": (False, True),
    "false_negatives": (True, False),
    "true_negatives": (False, False),
}
REPORT_METRICS = ("precision", "recall", "f1_score")

SELECTION_METRIC_DECIMALS = 12

# Each class's quantile sketch has a rank error of at most 1 / 2,000 + 1 / 10,000, so an AUC
# computed from the two sketches is off by at most 0.0012.
SKETCH_QUANTILE_COUNT = 1_000
SKETCH_ACCURACY = 10_000


def join_ground_truth(scores: DataFrame, flows: DataFrame) -> DataFrame:
    """Join logged scores to their flows' class, attack type and timestamp.

    Unmatched scores are dropped. Scores for a hot key are spread over many tasks to avoid skew.
    """
    ground_truth = flows.select(
        "row_id",
        "timestamp",
        is_attack().alias("is_attack"),
        attack_type().alias("attack_type"),
    )
    return join_large_lookup(scores, ground_truth, "row_id")


def outcome_count_exprs() -> list[Column]:
    """Return aggregate expressions that count the four ``OUTCOMES``."""
    return [
        count_if((col("is_attack") == actual) & (col("flagged") == predicted)).alias(
            name
        )
        for name, (actual, predicted) in OUTCOMES.items()
    ]


def outcome_sum_exprs() -> list[Column]:
    """Return aggregate expressions that sum partial counts from ``outcome_count_exprs``."""
    return [F.sum(name).alias(name) for name in OUTCOMES]


def _sum_outcomes(*outcomes: str) -> Column:
    first, *rest = map(col, outcomes)
    return sum(rest, first)


def count_outcomes(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with counts of the four ``OUTCOMES``."""
    return scores.groupBy(*group_cols).agg(*outcome_count_exprs())


def _unpivot_outcomes(counts: DataFrame, row_structs: Sequence[Column]) -> DataFrame:
    return counts.select("*", inline(array(*row_structs))).drop(*OUTCOMES)


def confusion_matrix(counts: DataFrame, classes: ClassNames = CLASSES) -> DataFrame:
    """Unpivot each ``count_outcomes`` row into four: ``flows`` by ``actual`` and ``predicted``."""
    cells = [
        struct(
            classes.name(lit(actual)).alias("actual"),
            classes.name(lit(predicted)).alias("predicted"),
            col(name).alias("flows"),
        )
        for name, (actual, predicted) in OUTCOMES.items()
    ]
    return _unpivot_outcomes(counts, cells)


def confusion_table(counts: DataFrame, classes: ClassNames = CLASSES) -> DataFrame:
    """Reshape each ``count_outcomes`` row into one row of prediction counts per true ``label``."""
    outcomes_by_label = {
        classes.benign: ("true_negatives", "false_positives"),
        classes.attack: ("false_negatives", "true_positives"),
    }
    row_structs = [
        struct(
            lit(label).alias("label"),
            col(neg).alias("pred_neg"),
            col(pos).alias("pred_pos"),
        )
        for label, (neg, pos) in outcomes_by_label.items()
    ]
    return _unpivot_outcomes(counts, row_structs)


def _class_metric_exprs(tp_col: str, fp_col: str, fn_col: str) -> dict[str, Column]:
    predicted = _sum_outcomes(tp_col, fp_col)
    actual = _sum_outcomes(tp_col, fn_col)
    return {
        "precision": ratio_or_zero(tp_col, predicted),
        "recall": ratio_or_zero(tp_col, actual),
        "f1_score": ratio_or_zero(2 * col(tp_col), predicted + actual),
        "support": actual,
        "occurs": predicted + actual > 0,
    }


def _attack_metric_exprs() -> dict[str, Column]:
    return _class_metric_exprs("true_positives", "false_positives", "false_negatives")


def classification_report(
    counts: DataFrame, classes: ClassNames = CLASSES
) -> DataFrame:
    """Compute precision, recall, F1 and support per ``count_outcomes`` row and ``entry``.

    The entries are each class that is actual or predicted at least once, ``accuracy`` (repeated in
    all three metrics), ``macro avg`` and ``weighted avg``. Undefined ratios are 0.
    """
    attack = _attack_metric_exprs()
    benign = _class_metric_exprs("true_negatives", "false_negatives", "false_positives")
    total = _sum_outcomes(*OUTCOMES)
    class_count = attack["occurs"].cast("int") + benign["occurs"].cast("int")

    def build_summary(metric_fn) -> dict[str, Column]:
        return {name: metric_fn(name) for name in REPORT_METRICS} | {
            "support": total,
            "occurs": total > 0,
        }

    def weighted_sum(name: str) -> Column:
        return attack[name] * attack["support"] + benign[name] * benign["support"]

    accuracy = ratio_or_zero(_sum_outcomes("true_positives", "true_negatives"), total)
    entries = {
        classes.attack: attack,
        classes.benign: benign,
        "accuracy": build_summary(lambda _: accuracy),
        "macro avg": build_summary(
            lambda name: ratio_or_zero(attack[name] + benign[name], class_count)
        ),
        "weighted avg": build_summary(
            lambda name: ratio_or_zero(weighted_sum(name), total)
        ),
    }
    row_structs = [
        struct(
            lit(entry).alias("entry"),
            *(value.alias(name) for name, value in row.items()),
        )
        for entry, row in entries.items()
    ]
    return _unpivot_outcomes(counts, row_structs).filter("occurs").drop("occurs")


def _sum_preceding(
    value: Column, partition_cols: Sequence[str], order_col: str
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0)).cast("double")


def compute_quality_metrics(
    scores: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute outcome counts, attack precision, recall and F1, and exact ``roc_auc`` per group.

    The AUC is the fraction of attack-benign pairs in which the attack scores higher, with ties
    counting half. It is null if a class is absent or any probability is null or non-finite.

    To avoid ranking a whole group in one task, scores are aggregated by probability and the
    distinct values are range-partitioned evenly. Pairs within a partition are counted locally;
    pairs across partitions are derived from the partition totals.
    """
    attack_count = _sum_outcomes("true_positives", "false_negatives")
    benign_count = _sum_outcomes("false_positives", "true_negatives")
    counts_by_probability = (
        scores.groupBy(*group_cols, finite_or_null(col("probability")).alias("level"))
        .agg(*outcome_count_exprs())
        .repartitionByRange(*group_cols, "level")
        .withColumn("slice", spark_partition_id())
    )
    benign_below = (
        _sum_preceding(benign_count, [*group_cols, "slice"], "level") + benign_count / 2
    )
    partition_totals = (
        counts_by_probability.withColumn("wins", attack_count * benign_below)
        .groupBy(*group_cols, "slice")
        .agg(
            *outcome_sum_exprs(),
            F.sum("wins").alias("wins"),
            every(isnotnull("level")).alias("usable"),
        )
    )
    totals = (
        partition_totals.withColumn(
            "wins",
            col("wins")
            + attack_count * _sum_preceding(benign_count, group_cols, "slice"),
        )
        .groupBy(*group_cols)
        .agg(*outcome_sum_exprs(), when(every("usable"), F.sum("wins")).alias("wins"))
    )
    attack_metrics = _attack_metric_exprs()
    return totals.select(
        *group_cols,
        *OUTCOMES,
        (attack_count + benign_count).alias("scores"),
        attack_count.alias("attack_scores"),
        benign_count.alias("benign_scores"),
        _sum_outcomes("true_positives", "false_positives").alias("flagged"),
        attack_metrics["precision"].alias("attack_precision"),
        attack_metrics["recall"].alias("attack_recall"),
        attack_metrics["f1_score"].alias("attack_f1"),
        try_divide("wins", attack_count.cast("double") * benign_count).alias("roc_auc"),
    )


def approx_roc_auc(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count each group's ``scores`` and estimate its AUC from one quantile sketch per class.

    Unlike fixed bins, quantiles stay accurate when the probabilities are tightly clustered.
    """
    probability = finite_or_null(col("probability"))
    quantile_levels = double_array_literal(
        (i + 0.5) / SKETCH_QUANTILE_COUNT for i in range(SKETCH_QUANTILE_COUNT)
    )
    sketches = scores.groupBy(*group_cols, "is_attack").agg(
        count("*").alias("scores"),
        every(probability.isNotNull()).alias("usable"),
        percentile_approx(probability, quantile_levels, SKETCH_ACCURACY).alias(
            "points"
        ),
    )
    is_benign = (~col("is_attack")).cast("int")
    cumulative_window = Window.partitionBy(*group_cols).orderBy("point")
    tie_window = cumulative_window.rangeBetween(Window.currentRow, Window.currentRow)
    benign_below = (
        F.sum(is_benign).over(cumulative_window) - F.sum(is_benign).over(tie_window) / 2
    )
    per_class = (
        sketches.withColumn("point", explode_outer("points"))
        .withColumn("beaten", benign_below)
        .groupBy(*group_cols, "is_attack", "scores", "usable")
        .agg((avg("beaten") / SKETCH_QUANTILE_COUNT).alias("share_beaten"))
    )
    auc = F.max(when(col("is_attack"), col("share_beaten")))
    return per_class.groupBy(*group_cols).agg(
        F.sum("scores").alias("scores"),
        when(count_if("usable") == 2, auc).alias("roc_auc"),
    )


def roc_curve(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute true and false positive counts and rates at each ``threshold_pct`` from 0 to 100.

    Only finite probabilities are used. Scores are first aggregated by the highest threshold they
    meet, so only those counts are exploded across the thresholds.
    """
    probability = col("probability")
    nearest_pct = rint(least(greatest(probability, lit(0.0)), lit(1.0)) * 100)
    floor_pct = when(probability >= nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    counts = (
        scores.filter(is_finite(probability))
        .groupBy(*group_cols, floor_pct.alias("reached"))
        .agg(
            count_if("is_attack").alias("attacks"),
            count_if(~col("is_attack")).alias("benign"),
        )
    )

    def count_flagged(count_col: str) -> Column:
        meets_threshold = col("reached") >= col("threshold_pct")
        return F.sum(when(meets_threshold, col(count_col)).otherwise(0))

    return (
        counts.withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .groupBy(*group_cols, "threshold_pct")
        .agg(
            count_flagged("attacks").alias("true_positives"),
            count_flagged("benign").alias("false_positives"),
            try_divide(count_flagged("attacks"), F.sum("attacks")).alias(
                "true_positive_rate"
            ),
            try_divide(count_flagged("benign"), F.sum("benign")).alias(
                "false_positive_rate"
            ),
        )
    )


def recall_by_attack_type(
    scores: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute detection counts, recall and mean probability per group and ``attack_type``."""
    return (
        scores.filter("is_attack")
        .groupBy(*group_cols, "attack_type")
        .agg(
            count("*").alias("attacks"),
            count_if("flagged").alias("caught"),
            (count_if("flagged") / count("*")).alias("recall"),
            avg(finite_or_null(col("probability"))).alias("mean_probability"),
        )
    )


def select_best_models(
    metrics: DataFrame, group_cols: Sequence[str], tiebreak_col: str
) -> DataFrame:
    """Return the ``compute_quality_metrics`` row with the highest ``merit`` in each group.

    ``merit`` is the AUC, falling back to the attack F1. Ties go to the lowest ``tiebreak_col``.
    """
    candidates = metrics.withColumn("merit", coalesce("roc_auc", "attack_f1"))
    order_by = [F.round("merit", SELECTION_METRIC_DECIMALS).desc(), col(tiebreak_col)]
    return top_n_per_group(candidates, group_cols, order_by, places=1).drop("place")
