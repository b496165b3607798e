"""DuckDB reference SQL for the model queries that can be expressed in it, used in parity tests."""

from wardlake.gold.sql import PATIENT_FEATURES
from wardlake.model.features import FEATURES, NUMERIC_FEATURES

_FLAG_CONDITIONS = {
    "has_dialysis": "has_dialysis",
    "is_diabetic": "hba1c >= 6.5",
    "is_obese": "bmi >= 30",
    "is_hypertensive": "systolic_bp >= 140",
    "has_ckd": "egfr < 60",
    "is_elderly": "age >= 65",
}

RISK_FLAG_SEGMENTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS flag_name, {condition} AS flag_value, count(*) AS patient_count,
           count(*) FILTER (readmitted_30d) AS readmitted_count,
           avg(readmitted_30d::INTEGER) AS readmission_rate
    FROM cohort_features GROUP BY flag_value"""
    for name, condition in _FLAG_CONDITIONS.items()
)

_NAN_TO_NULL_COLUMNS = ", ".join(
    f"nullif({name}::DOUBLE, 'NaN') AS {name}" for name in NUMERIC_FEATURES
)
_IMPUTED_COLUMNS = ", ".join(
    f"coalesce({name}, median({name}) OVER (), 0) AS {name}"
    for name in NUMERIC_FEATURES
)
_FLAG_COLUMNS = ", ".join(
    f"coalesce({condition}, false)::INTEGER AS {name}"
    for name, condition in _FLAG_CONDITIONS.items()
)

FEATURE_MATRIX = f"""
SELECT patient_id, {_IMPUTED_COLUMNS}, {_FLAG_COLUMNS},
       (dense_rank() OVER (ORDER BY coalesce(gender, 'unknown')) - 1)::INTEGER AS gender_encoded
FROM (SELECT patient_id, gender, has_dialysis, {_NAN_TO_NULL_COLUMNS} FROM cohort_features)
"""

SCORES = f"""
WITH RECURSIVE inputs AS (
    SELECT patient_id, [{", ".join(FEATURES)}] AS vector, 0 AS node FROM ({FEATURE_MATRIX})),
nodes AS (
    SELECT tree_id, generate_subscripts(cover, 1) - 1 AS node, unnest(left_child) AS left_child,
           unnest(right_child) AS right_child, unnest(threshold) AS threshold,
           list_position({list(FEATURES)}, unnest(split_feature)) AS feature,
           unnest(leaf_value) AS leaf_value
    FROM model_trees),
walk(patient_id, tree_id, node) AS (
    SELECT patient_id, tree_id, 0 FROM inputs JOIN nodes USING (node)
    UNION ALL
    SELECT patient_id, tree_id, if(vector[feature] < threshold, left_child, right_child)
    FROM walk JOIN nodes USING (tree_id, node) JOIN inputs USING (patient_id)
    WHERE left_child >= 0),
margins AS (
    SELECT patient_id, list_sum(list(leaf_value ORDER BY tree_id)) AS margin
    FROM walk JOIN nodes USING (tree_id, node)
    WHERE left_child < 0
    GROUP BY patient_id)
SELECT patient_id, margin, 1 / (1 + exp(-margin)) AS readmission_risk_score,
       (readmission_risk_score >= 0.5)::INTEGER AS predicted_readmitted,
       readmitted_30d::INTEGER AS actual_readmitted
FROM margins JOIN cohort_features USING (patient_id)
"""


def _class_metrics_sql(label: int) -> str:
    true_positives = f"count(*) FILTER (predicted_readmitted = {label} AND actual_readmitted = {label})"
    predicted = f"count(*) FILTER (predicted_readmitted = {label})"
    actual = f"count(*) FILTER (actual_readmitted = {label})"
    return f"""coalesce({true_positives} / nullif({predicted}, 0), 0) AS precision,
        coalesce({true_positives} / nullif({actual}, 0), 0) AS recall,
        coalesce(2 * {true_positives} / nullif({predicted} + {actual}, 0), 0) AS f1"""


EVALUATION = f"""
WITH scores AS MATERIALIZED ({SCORES})
SELECT count(*) AS patient_count,
       count(*) FILTER (predicted_readmitted = 1 AND actual_readmitted = 1) AS true_positives,
       count(*) FILTER (predicted_readmitted = 1 AND actual_readmitted = 0) AS false_positives,
       count(*) FILTER (predicted_readmitted = 0 AND actual_readmitted = 0) AS true_negatives,
       count(*) FILTER (predicted_readmitted = 0 AND actual_readmitted = 1) AS false_negatives,
       (SELECT avg((1 + sign(p.readmission_risk_score - n.readmission_risk_score)) / 2)
        FROM scores AS p JOIN scores AS n ON p.actual_readmitted > n.actual_readmitted) AS auc_roc,
       {_class_metrics_sql(1)}
FROM scores
"""

CLASS_REPORT = f"""
WITH scores AS MATERIALIZED ({SCORES}),
classes AS (
    SELECT '0' AS report_line, {_class_metrics_sql(0)},
           count(*) FILTER (actual_readmitted = 0) AS support
    FROM scores
    UNION ALL
    SELECT '1', {_class_metrics_sql(1)}, count(*) FILTER (actual_readmitted = 1) FROM scores)
SELECT * FROM classes
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', coalesce(sum(COLUMNS('precision|recall|f1') * support), 0)
                           / greatest(sum(support), 1), sum(support)::BIGINT
FROM classes
UNION ALL
SELECT 'accuracy', coalesce(avg(hit), 0) AS accuracy, accuracy, accuracy, count(*)
FROM (SELECT (predicted_readmitted = actual_readmitted)::INTEGER AS hit FROM scores)
"""

CALIBRATION_BY_GENDER = f"""
SELECT coalesce(gender, 'unknown') AS gender,
       least(floor(10 * readmission_risk_score), 9)::INTEGER AS score_band,
       count(*) AS patient_count, avg(readmission_risk_score) AS mean_score,
       avg(actual_readmitted) AS observed_rate
FROM ({SCORES}) JOIN cohort_features USING (patient_id)
GROUP BY 1, 2
"""

_MISSING_FEATURE_COUNT = " + ".join(
    f"coalesce(isnan({name}), true)::INTEGER" for name in NUMERIC_FEATURES
)

RISK_WORKLIST = f"""
SELECT patient_id, readmission_risk_score, {_MISSING_FEATURE_COUNT} AS filled_features
FROM ({SCORES}) JOIN cohort_features USING (patient_id)
WHERE predicted_readmitted = 1
"""

THRESHOLD_REPORT = f"""
SELECT step / 20 AS threshold, count(*) FILTER (predicted_readmitted = 1) AS flagged_count,
       {_class_metrics_sql(1)}
FROM (
    SELECT step, actual_readmitted, (20 * score >= step)::INTEGER AS predicted_readmitted
    FROM (SELECT readmission_risk_score AS score, actual_readmitted, unnest(range(1, 20)) AS step
          FROM ({SCORES})))
GROUP BY step
"""


def _unpivot_features_sql(cohort: str, table: str) -> str:
    return f"""
    SELECT '{cohort}' AS cohort, * FROM (SELECT {_NAN_TO_NULL_COLUMNS} FROM {table})
    UNPIVOT INCLUDE NULLS (value FOR feature_name IN ({", ".join(NUMERIC_FEATURES)}))"""


FEATURE_DRIFT = f"""
WITH measured AS (
    {_unpivot_features_sql("baseline", "cohort_features")}
    UNION ALL {_unpivot_features_sql("current", f"({PATIENT_FEATURES})")}),
deciles AS (
    SELECT feature_name,
           list_distinct([sorted[1 + tenth * (len(sorted) - 1) // 10] FOR tenth IN range(1, 10)])
               AS edges
    FROM (SELECT feature_name, list(value ORDER BY value) AS sorted
          FROM measured WHERE cohort = 'baseline' AND value IS NOT NULL GROUP BY feature_name)),
bands AS (
    SELECT feature_name,
           if(value IS NULL, NULL, coalesce(len([1 FOR edge IN edges IF edge < value]), 0)) AS band,
           count(*) FILTER (cohort = 'baseline') / (SELECT count(*) FROM cohort_features) AS was,
           count(*) FILTER (cohort = 'current') / (SELECT count(*) FROM silver_patient) AS now
    FROM measured LEFT JOIN deciles USING (feature_name)
    GROUP BY 1, 2)
SELECT feature_name,
       sum(if(band IS NULL, was, 0)) AS baseline_missing_share,
       sum(if(band IS NULL, now, 0)) AS current_missing_share,
       sum((greatest(now, 1e-4) - greatest(was, 1e-4))
           * ln(greatest(now, 1e-4) / greatest(was, 1e-4))) AS stability_index,
       CASE WHEN stability_index >= 0.25 THEN 'major'
            WHEN stability_index >= 0.1 THEN 'moderate' ELSE 'none' END AS shift
FROM bands
GROUP BY feature_name
"""
