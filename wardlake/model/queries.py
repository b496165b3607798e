"""Model jobs that run on an extract's cohort. Non-training jobs use the extract's saved trees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.gold.publish import GoldPublisher
from wardlake.model import drift, explain, segments
from wardlake.model.baseline import BaselineModel
from wardlake.model.features import (
    LABEL,
    FeatureEncoding,
    estimate_medians,
    gender_or_unknown,
)
from wardlake.model.forest import Forest
from wardlake.model.registry import collect_trees
from wardlake.model.scoring import SCORE_COLUMN, publish_scores, score, with_prediction
from wardlake.operators.projection import alias_columns
from wardlake.session import run_in_parallel
from wardlake.sources.extract import EXTRACT_CLOCK, Extract
from wardlake.sources.store import Store


def _read_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return Extract(spark, data_dir).read("cohort_features")


def _build_feature_matrix(
    spark: SparkSession, data_dir: str, *passthrough_cols: Column | str
) -> DataFrame:
    cohort = _read_cohort(spark, data_dir)
    return FeatureEncoding.fit(cohort).apply(cohort, *passthrough_cols)


def _load_matrix_and_forest(
    spark: SparkSession, data_dir: str, *passthrough_cols: Column | str
) -> tuple[DataFrame, Forest]:
    feature_matrix, forest = run_in_parallel(
        spark,
        lambda: _build_feature_matrix(spark, data_dir, *passthrough_cols),
        lambda: Forest(collect_trees(Extract(spark, data_dir).read("model_trees"))),
    )
    return feature_matrix, forest


def _predict_readmissions(
    spark: SparkSession, data_dir: str, *passthrough_cols: Column | str
) -> DataFrame:
    return with_prediction(
        score(*_load_matrix_and_forest(spark, data_dir, LABEL, *passthrough_cols))
    )


def risk_flag_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute readmission rates for each value of each clinical risk flag."""
    return segments.summarise_by_risk_flag(_read_cohort(spark, data_dir))


def prepare_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 26 model inputs: impute exact medians, cast flags to integers and encode gender."""
    return _build_feature_matrix(spark, data_dir)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians of the numeric features in a single pass."""
    return estimate_medians(_read_cohort(spark, data_dir))


def logistic_readmission_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the logistic regression baseline, and return its score for every patient."""
    feature_matrix = _build_feature_matrix(spark, data_dir, LABEL)
    baseline = BaselineModel.fit(feature_matrix)
    baseline.save(Store.scratch(spark))
    return feature_matrix.select(
        "patient_id",
        *alias_columns(
            baseline_risk_score=baseline.score(),
            actual_readmitted=F.col(LABEL).cast("int"),
        ),
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each patient's margin, score and prediction to `gold.cohort_scores`."""
    return publish_scores(Store.scratch(spark), _predict_readmissions(spark, data_dir))


def explain_patient_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each patient's score and top three risk factors to `gold.patient_risk_factors`."""
    return explain.publish_risk_factors(
        Store.scratch(spark), *_load_matrix_and_forest(spark, data_dir)
    )


def patient_feature_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Shapley value for each patient and feature."""
    return explain.contributions(*_load_matrix_and_forest(spark, data_dir))


def contributions_by_feature_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the magnitude and direction of contributions by feature and value decile."""
    return explain.summarise_contributions_by_value(
        *_load_matrix_and_forest(spark, data_dir)
    )


def global_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean absolute contribution."""
    return explain.compute_feature_importance(*_load_matrix_and_forest(spark, data_dir))


def highest_risk_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the highest-risk patient's margin into cumulative feature contributions."""
    return explain.build_waterfall(*_load_matrix_and_forest(spark, data_dir))


def top_risk_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk patients and their top risk factors."""
    return explain.explain_top_risk_patients(*_load_matrix_and_forest(spark, data_dir))


def cohort_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the model's cohort and the features built from the silver layer."""
    publisher = GoldPublisher(
        Store.scratch(spark), Extract(spark, data_dir), EXTRACT_CLOCK
    )
    return drift.feature_drift(
        _read_cohort(spark, data_dir), publisher.patient_features()
    )
