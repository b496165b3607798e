"""Tests for feature preparation, splitting and fitting, using exact properties and holdout accuracy."""

import math
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import index_by_key, values
from wardlake.model import queries
from wardlake.model.baseline import PENALTY, BaselineModel
from wardlake.model.drift import feature_drift
from wardlake.model.features import FEATURES, LABEL, FeatureEncoding
from wardlake.model.registry import ModelRegistry
from wardlake.model.scoring import score
from wardlake.sources.extract import Extract
from wardlake.sources.literal import create_literal_df
from wardlake.sources.schemas import COHORT_FEATURES, MODEL_TREES

REPO_ROOT = Path(__file__).parents[1]


@pytest.fixture
def cohort(spark, extract):
    return Extract(spark, extract).read("cohort_features")


def make_cohort(spark, rows):
    records = (
        {"patient_id": f"p{index}", LABEL: False} | row
        for index, row in enumerate(rows)
    )
    return create_literal_df(spark, records, COHORT_FEATURES)


def make_cohort_of_size(spark, size):
    return make_cohort(spark, ({"age": n % 90, LABEL: n % 4 == 0} for n in range(size)))


@pytest.mark.parametrize(
    "listed_genders", [10, 2], ids=["codes_listed", "codes_joined"]
)
def test_imputes_exact_median_without_setting_flags(
    spark, store, monkeypatch, listed_genders
):
    monkeypatch.setattr("wardlake.operators.codes.MAX_LISTED_VALUES", listed_genders)
    samples = {
        7.0: "male",
        8.0: "Male",
        10.0: None,
        99.0: "male",
        None: "ä",
        math.nan: "male",
    }
    df = make_cohort(
        spark, ({"hba1c": hba1c, "gender": gender} for hba1c, gender in samples.items())
    )
    ModelRegistry(store).save(
        "model", create_literal_df(spark, [], MODEL_TREES), FeatureEncoding.fit(df)
    )
    encoding = ModelRegistry(store).load("model").encoding
    features_df = encoding.apply(df)
    assert features_df.columns == ["patient_id", *FEATURES]
    assert values(features_df, "hba1c", "is_diabetic", "gender_encoded", "bmi") == [
        (7.0, 1, 1, 0.0),
        (8.0, 1, 0, 0.0),
        (9.0, 0, 1, 0.0),
        (9.0, 0, 3, 0.0),
        (10.0, 1, 2, 0.0),
        (99.0, 1, 1, 0.0),
    ]
    unseen_df = encoding.apply(make_cohort(spark, [{"gender": "unseen"}]))
    assert values(unseen_df, "hba1c", "gender_encoded") == [(9.0, 2)]


def test_baseline_matches_newton_method_optimum(spark, extract):
    features = queries.prepare_feature_matrix(spark, extract).toArrow().to_pandas()
    predictions = index_by_key(
        queries.logistic_readmission_baseline(spark, extract), "patient_id"
    )
    rows = [predictions[patient_id] for patient_id in features.pop("patient_id")]
    labels = np.array([row["actual_readmitted"] for row in rows])
    design_matrix = np.c_[
        np.ones(len(rows)), ((features - features.mean()) / features.std()).fillna(0)
    ]
    ridge = np.diag([0] + [2 * PENALTY] * len(FEATURES))
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = design_matrix.T @ (probs - labels) / len(rows) + ridge @ weights
        hessian = (design_matrix.T * probs * (1 - probs)) @ design_matrix / len(
            rows
        ) + ridge
        weights -= np.linalg.solve(hessian, gradient)
    assert [row["baseline_risk_score"] for row in rows] == pytest.approx(
        probs, abs=1e-7
    )


def test_single_class_baseline_predicts_that_class_after_reload(spark, store):
    df = make_cohort(spark, [{LABEL: True, "age": 1}, {LABEL: True, "age": 2}])
    features_df = FeatureEncoding.fit(df).apply(df, LABEL)
    BaselineModel.fit(features_df).save(store)
    assert values(
        features_df.select(BaselineModel.load(store).score().alias("risk"))
    ) == [(1.0,), (1.0,)]


def test_drift_flags_only_shifted_or_missing_features(cohort):
    shifted_df = cohort.withColumns(
        {"bmi": F.col("bmi") + 8, "egfr": F.lit(None).cast("double")}
    )
    drift_df = feature_drift(cohort, shifted_df).where("stability_index > 0")
    assert values(drift_df, "feature_name", "shift") == [
        ("bmi", "major"),
        ("egfr", "major"),
    ]
