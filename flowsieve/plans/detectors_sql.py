"""DuckDB reference queries for the reports in ``detectors``."""

from flowsieve.plans.shared_sql import FLOWS

SCORES = f"""{FLOWS},
scores AS (
    SELECT detector_id, scored_at, flagged, probability, is_attack, attack_type, flow_date,
           class AS actual, if(flagged, 'ATTACK', 'BENIGN') AS predicted
    FROM detector_scores JOIN flows USING (row_id))"""


def _quality_metrics_sql(keys: str) -> str:
    """Build the F1 and AUC CTEs. AUC uses the rank-sum formula, with average ranks for ties."""
    return f"""
ranked AS (
    SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY probability)
              + (count(*) OVER (PARTITION BY {keys}, probability) - 1) / 2 AS mean_rank
    FROM scores),
quality AS (
    SELECT {keys}, count(*) AS scores, count(*) FILTER (is_attack) AS attack_scores,
           count(*) FILTER (NOT is_attack) AS benign_scores,
           coalesce(2 * count(*) FILTER (is_attack AND flagged)
                    / nullif(count(*) FILTER (flagged) + attack_scores, 0), 0) AS attack_f1,
           if(count(*) FILTER (isfinite(probability)) = count(*),
              (sum(mean_rank) FILTER (is_attack) - attack_scores * (attack_scores + 1) / 2)
              / nullif(attack_scores * benign_scores, 0), NULL) AS roc_auc
    FROM ranked GROUP BY {keys})"""


_REPORT = """
per_class AS (
    SELECT detector_id, entry, count(*) FILTER (actual = entry AND predicted = entry) AS correct,
           count(*) FILTER (actual = entry) AS support,
           coalesce(correct / nullif(count(*) FILTER (predicted = entry), 0), 0) AS "precision",
           coalesce(correct / nullif(support, 0), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1_score
    FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS entry FROM scores)
    GROUP BY detector_id, entry),
report AS (
    SELECT detector_id, entry, "precision", recall, f1_score, support FROM per_class
    UNION ALL
    SELECT detector_id, 'accuracy', sum(correct) / sum(support), sum(correct) / sum(support),
           sum(correct) / sum(support), sum(support)::BIGINT
    FROM per_class GROUP BY detector_id
    UNION ALL
    SELECT detector_id, 'macro avg', avg("precision"), avg(recall), avg(f1_score),
           sum(support)::BIGINT
    FROM per_class GROUP BY detector_id
    UNION ALL
    SELECT detector_id, 'weighted avg', sum("precision" * support) / sum(support),
           sum(recall * support) / sum(support), sum(f1_score * support) / sum(support),
           sum(support)::BIGINT
    FROM per_class GROUP BY detector_id)"""

CONFUSION_MATRIX = f"""
WITH {SCORES},
cells AS (
    SELECT detector_id, unnest(['ATTACK', 'ATTACK', 'BENIGN', 'BENIGN']) AS actual,
           unnest(['ATTACK', 'BENIGN', 'ATTACK', 'BENIGN']) AS predicted
    FROM scores GROUP BY detector_id)
SELECT detector_id, actual, predicted, count(flagged) AS flows
FROM cells LEFT JOIN scores USING (detector_id, actual, predicted) GROUP BY 1, 2, 3"""

CLASSIFICATION_REPORT = f"WITH {SCORES}, {_REPORT} SELECT * FROM report"

ROC_AUC = f"""
WITH {SCORES}, {_quality_metrics_sql("detector_id")}
SELECT detector_id, attack_scores, benign_scores, roc_auc FROM quality"""

ROC_CURVE = f"""
WITH {SCORES},
alarms AS (
    SELECT *, probability >= threshold_pct / 100 AS alarm
    FROM (SELECT *, unnest(generate_series(0, 100))::INT AS threshold_pct FROM scores)
    WHERE isfinite(probability))
SELECT detector_id, threshold_pct,
       count(*) FILTER (alarm AND is_attack) AS true_positives,
       count(*) FILTER (alarm AND NOT is_attack) AS false_positives,
       true_positives / nullif(count(*) FILTER (is_attack), 0) AS true_positive_rate,
       false_positives / nullif(count(*) FILTER (NOT is_attack), 0) AS false_positive_rate
FROM alarms GROUP BY detector_id, threshold_pct"""

RECALL_BY_ATTACK_TYPE = f"""
WITH {SCORES}
SELECT detector_id, attack_type, count(*) AS attacks, count(*) FILTER (flagged) AS caught,
       caught / attacks AS recall,
       avg(probability) FILTER (isfinite(probability)) AS mean_probability
FROM scores WHERE is_attack GROUP BY detector_id, attack_type"""

DETECTOR_QUALITY_BY_DAY = f"""
WITH {SCORES}, {_quality_metrics_sql("detector_id, flow_date")}
SELECT detector_id, flow_date, scores, attack_scores, attack_f1, roc_auc
FROM quality WHERE flow_date IS NOT NULL"""

BEST_MODEL_PER_TRIAL = f"""
WITH {SCORES}, {_quality_metrics_sql("detector_id")}
SELECT trial, detector_id, model_name, roc_auc, attack_f1, coalesce(roc_auc, attack_f1) AS merit
FROM quality JOIN detectors USING (detector_id)
QUALIFY row_number() OVER (PARTITION BY trial ORDER BY round(merit, 12) DESC, detector_id) = 1"""

EXPORTED_METRICS = f"""
WITH {SCORES}, {_quality_metrics_sql("detector_id")}, {_REPORT}
SELECT trial, model_name, roc_auc, max(f1_score) FILTER (entry = 'accuracy') AS accuracy,
       coalesce(max(f1_score) FILTER (entry = 'ATTACK'), 0) AS attack_f1,
       max(f1_score) FILTER (entry = 'macro avg') AS macro_f1,
       max(f1_score) FILTER (entry = 'weighted avg') AS weighted_f1, max(support) AS support
FROM report JOIN quality USING (detector_id) JOIN detectors USING (detector_id)
GROUP BY trial, model_name, roc_auc"""
