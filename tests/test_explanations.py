"""Check risk scores and Shapley values against brute-force reference implementations."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Row

from tests.support import index_by_key, read_rows, collect_records, values
from wardlake.model import explain, queries
from wardlake.model.features import FEATURES
from wardlake.model.forest import Forest
from wardlake.model.shapley import MAX_TABLE_CELLS, Explainer
from wardlake.sources.literal import create_literal_df

NODE_FIELDS = (
    "left_child",
    "right_child",
    "split_feature",
    "threshold",
    "leaf_value",
    "cover",
)


def expected_tree_output(tree: Row, patient: dict, coalition, node: int = 0) -> float:
    left = tree.left_child[node]
    right = tree.right_child[node]
    if left < 0:
        return tree.leaf_value[node]
    feature = tree.split_feature[node]
    if feature in coalition:
        child = left if patient[feature] < tree.threshold[node] else right
        return expected_tree_output(tree, patient, coalition, child)
    weighted = (
        tree.cover[child] * expected_tree_output(tree, patient, coalition, child)
        for child in (left, right)
    )
    return sum(weighted) / tree.cover[node]


def brute_force_shapley(tree: Row, patient: dict) -> np.ndarray:
    split_features = set(tree.split_feature) - {""}
    shap_values = np.zeros(len(FEATURES))
    for feature in split_features:
        for size in range(len(split_features)):
            weight = 1 / (
                len(split_features) * math.comb(len(split_features) - 1, size)
            )
            for coalition in combinations(split_features - {feature}, size):
                baseline = expected_tree_output(tree, patient, coalition)
                marginal = (
                    expected_tree_output(tree, patient, (*coalition, feature))
                    - baseline
                )
                shap_values[FEATURES.index(feature)] += weight * marginal
    return shap_values


def random_tree(rng: random.Random, depth: int) -> Row:
    """Build a random unbalanced tree.

    Uses few features and thresholds so that they repeat along paths and inputs fall exactly on
    split thresholds.
    """
    nodes = []

    def build_subtree(level: int, cover: float) -> int:
        node = len(nodes)
        nodes.append((-1, -1, "", 0.0, rng.uniform(-1, 1), cover))
        if level < depth and rng.random() < 0.85:
            left_cover = cover * rng.uniform(0.01, 0.99)
            children = build_subtree(level + 1, left_cover), build_subtree(
                level + 1, cover - left_cover
            )
            nodes[node] = (
                *children,
                rng.choice(FEATURES[:5]),
                rng.randint(1, 3),
                0,
                cover,
            )
        return node

    build_subtree(0, 100.0)
    return Row(**dict(zip(NODE_FIELDS, map(list, zip(*nodes)))))


@pytest.mark.parametrize(
    "table_cells", [MAX_TABLE_CELLS, 0], ids=["tables", "leaf_by_leaf"]
)
@pytest.mark.parametrize("depth", [0, 1, 4, 5, 9])
def test_margins_and_contributions_match_brute_force(depth, table_cells):
    rng = random.Random(depth)
    trees = [random_tree(rng, depth) for _ in range(5)]
    inputs = (
        np.random.default_rng(depth).integers(0, 4, (len(FEATURES), 6)).astype(float)
    )
    forest = Forest(trees)
    explainer = Explainer(forest, table_cells)
    assert explainer.base_value == pytest.approx(
        sum(expected_tree_output(tree, {}, ()) for tree in trees)
    )
    results = zip(inputs.T, forest.margins(inputs), explainer.contributions(inputs).T)
    for features, margin, shap_values in results:
        patient = dict(zip(FEATURES, features))
        assert margin == pytest.approx(
            sum(expected_tree_output(tree, patient, FEATURES) for tree in trees)
        )
        expected = sum(brute_force_shapley(tree, patient) for tree in trees)
        assert shap_values == pytest.approx(expected, abs=1e-12)


def test_contribution_ties_are_broken_by_feature_order(spark):
    leaves = [(-1, -1, "", 0.0, value, 1.0) for value in (-1.0, 1.0)]
    stump = Row(**dict(zip(NODE_FIELDS, zip((1, 2, "bmi", 30.0, 0.0, 2.0), *leaves))))
    schema = ", ".join(["patient_id string", *(f"{name} double" for name in FEATURES)])
    features_df = create_literal_df(spark, [dict.fromkeys(FEATURES, 0.0)], schema)
    result = explain.compute_risk_factors(features_df, Forest([stump])).first()
    assert result.top_risk_factors == "bmi, age, active_condition_count"
    assert result.readmission_risk_score == pytest.approx(1 / (1 + math.e))


@pytest.fixture(scope="module")
def contributions(spark, tiny_extract):
    """Return the sample cohort's contributions in long format, sorted in FEATURES order."""
    pdf = (
        queries.patient_feature_contributions(spark, tiny_extract).toArrow().to_pandas()
    )
    pdf["size"] = pdf.contribution.abs()
    return pdf.sort_values("feature_name", key=lambda names: names.map(FEATURES.index))


@pytest.fixture(scope="module")
def margins(contributions, tiny_extract) -> dict[str, float]:
    """Compute each patient's margin by traversing the saved trees, sorted by descending risk."""
    trees = [Row(**tree) for tree in read_rows(tiny_extract, "model_trees")]
    inputs = contributions.pivot(
        index="patient_id", columns="feature_name", values="feature_value"
    )
    margin_by_patient = {
        patient_id: sum(expected_tree_output(tree, patient, FEATURES) for tree in trees)
        for patient_id, patient in inputs.to_dict("index").items()
    }
    return dict(sorted(margin_by_patient.items(), key=lambda item: (-item[1], item[0])))


def sort_by_magnitude(contributions, patient_id: str):
    patient_rows = contributions[contributions.patient_id == patient_id]
    return patient_rows.sort_values("size", ascending=False, kind="stable")


def test_contributions_and_base_value_sum_to_margin(
    contributions, margins, tiny_extract
):
    assert len(contributions) == len(FEATURES) * len(
        read_rows(tiny_extract, "cohort_features")
    )
    (base_value,) = contributions.base_value.unique()
    totals = contributions.groupby("patient_id").contribution.sum() + base_value
    assert totals.to_dict() == pytest.approx(margins, abs=1e-10)


def test_risk_factors_and_top_ten_patients(spark, tiny_extract, contributions, margins):
    explanations = index_by_key(
        queries.explain_patient_risk_factors(spark, tiny_extract), "patient_id"
    )
    assert explanations.keys() == margins.keys()
    for patient_id, row in explanations.items():
        factors = sort_by_magnitude(contributions, patient_id).feature_name[:3]
        assert row["top_risk_factors"] == ", ".join(factors)
        assert row["readmission_risk_score"] == pytest.approx(
            1 / (1 + math.exp(-margins[patient_id]))
        )
    top_patients = collect_records(
        queries.top_risk_patients(spark, tiny_extract).orderBy("risk_rank")
    )
    ranked = [
        {"risk_rank": rank, **explanations[patient_id]}
        for rank, patient_id in enumerate(margins, 1)
    ]
    assert top_patients == ranked[:10]


def test_waterfall_ends_at_highest_margin(spark, tiny_extract, contributions, margins):
    patient_id, margin = next(iter(margins.items()))
    steps = collect_records(
        queries.highest_risk_waterfall(spark, tiny_extract).orderBy("step_no")
    )
    expected = sort_by_magnitude(contributions, patient_id)
    assert {step["patient_id"] for step in steps} == {patient_id}
    assert [step["feature_name"] for step in steps] == list(expected.feature_name)
    assert steps[-1]["running_margin"] == pytest.approx(margin)


def test_importance_is_mean_absolute_contribution(spark, tiny_extract, contributions):
    means = contributions.groupby("feature_name", sort=False)["size"].mean()
    expected = means.sort_values(ascending=False, kind="stable")
    result_df = queries.global_feature_importance(spark, tiny_extract)
    ranks, names, importances = zip(
        *values(result_df, "importance_rank", *result_df.columns[:2])
    )
    assert (ranks, names) == (tuple(range(1, 27)), tuple(expected.index))
    assert importances == pytest.approx(tuple(expected))


def test_decile_bins_aggregate_patient_contributions(
    spark, tiny_extract, contributions
):
    deciles = collect_records(
        queries.contributions_by_feature_value(spark, tiny_extract)
    )
    assert sum(decile["patient_count"] for decile in deciles) == len(contributions)
    assert {decile["value_band"] for decile in deciles} == set(range(10))
    for decile in deciles:
        feature_rows = contributions[
            contributions.feature_name == decile["feature_name"]
        ]
        bin_rows = feature_rows[
            feature_rows.feature_value.between(
                decile["lowest_value"], decile["highest_value"]
            )
        ]
        assert decile["patient_count"] == len(bin_rows)
        assert decile["mean_contribution"] == pytest.approx(
            bin_rows.contribution.mean()
        )
