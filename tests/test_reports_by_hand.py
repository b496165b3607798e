"""Check reports against hand-calculated results on small datasets."""

import math

from tests.support import CLOCK, at, silver, make_stay, values
from wardlake.gold import labs, population, readmission
from wardlake.governance import identity
from wardlake.model import segments
from wardlake.model.features import LABEL
from wardlake.model.scoring import SCORE_COLUMN, with_prediction
from wardlake.sources.literal import create_literal_df
from wardlake.sources.schemas import COHORT_FEATURES

STAYS = [
    make_stay("p", "2023-12-20", "2023-12-22", service_provider="A"),
    make_stay("p", "2023-12-20", "2023-12-24", service_provider="B"),
    make_stay("p", "2024-01-23", "2024-01-24", service_provider="B"),
    make_stay("p", "2024-01-24T12:00", "2024-01-27T12:00", service_provider="B"),
    make_stay("p", "2024-02-27", "2024-02-28"),
    make_stay("p", "2024-03-01", None),
    make_stay("q", "2024-03-02", "2024-03-01"),
]


def make_patients(spark, columns: str, *rows: tuple):
    column_names = ["patient_id", *columns.split()]
    records = (
        dict(zip(column_names, (str(index), *row))) for index, row in enumerate(rows)
    )
    return silver(spark, "patient", records)


def verdicts(spark):
    """Build predictions with a confusion matrix of TP=2, FP=1, FN=1 and TN=2."""
    scores = [
        (1.0, True),
        (0.9, True),
        (0.5, False),
        (0.3, True),
        (0.05, False),
        (0.01, False),
    ]
    rows = (
        {"gender": "f", SCORE_COLUMN: score, LABEL: label} for score, label in scores
    )
    schema = f"gender string, {SCORE_COLUMN} double, {LABEL} boolean"
    return with_prediction(create_literal_df(spark, rows, schema))


def test_31_day_gap_ends_readmission_chain(spark):
    assert values(readmission.find_chains(silver(spark, "encounter", STAYS))) == [
        ("p", at("2023-12-20"), at("2024-01-27T12:00"), 3, 30),
        ("p", at("2024-02-27"), None, 2, 2),
    ]


def test_readmission_rates_group_by_discharge_provider_and_year(spark):
    assert values(
        readmission.compute_rates_by_provider_and_year(
            silver(spark, "encounter", STAYS)
        )
    ) == [
        (None, 2024, 2, 1, 0.5, 0.0),
        ("B", 2023, 1, 1, 1.0, 4.0),
        ("B", 2024, 2, 1, 0.5, 2.0),
    ]


def test_abnormal_rates_treat_bounds_as_normal_and_exclude_missing_ranges(spark):
    lab_results = [
        (1, 2, 5),
        (2, 2, 5),
        (9, None, 5),
        (9, None, 5),
        (9, 2, None),
        (9, None, None),
    ]
    columns = ("value_quantity", "reference_range_low", "reference_range_high")
    base_row = {
        "patient_id": "p",
        "loinc_code": "x",
        "effective_datetime": at("2024-05-31T23:59"),
    }
    rows = (
        base_row | dict(zip(columns, result))
        for result in [*lab_results, (math.nan, 2, 5)]
    )
    rates_df = labs.compute_abnormal_rates(silver(spark, "observation", rows))
    assert values(rates_df) == [("x", "2024-05", 5, 1, 2, 1, 0.6)]


def test_age_distribution_bins_ages_with_null_band_for_implausible_values(spark):
    rows = [
        ("2015-01-01", "f", True),
        ("2015-01-02", "f", None),
        ("1900-01-01", "f", False),
    ]
    patients_df = make_patients(
        spark, "birth_date gender deceased", *rows, ("2015", "f", True)
    )
    assert values(population.compute_age_distribution(patients_df, CLOCK.today)) == [
        (None, "f", 2, 1, 0.5),
        (0, "f", 1, 0, 0.25),
        (10, "f", 1, 1, 0.25),
    ]


def test_top_conditions_returns_ten_per_age_band_and_breaks_ties_by_lowest_code(spark):
    patients_df = make_patients(spark, "birth_date", *[("1980-06-01",)] * 4, (None,))
    diagnoses = [("0", code) for code in "abcdefghijkzz"] + [("1", "z"), ("4", "a")]
    rows = (
        {"patient_id": patient_id, "snomed_code": code}
        for patient_id, code in diagnoses
    )
    conditions_df = silver(spark, "condition", rows)
    tied_rows = [(40, rank, code, 1, 0.25) for rank, code in enumerate("abcdefghi", 2)]
    top_conditions_df = population.get_top_conditions(
        conditions_df, patients_df, CLOCK.today
    )
    assert values(top_conditions_df) == [(40, 1, "z", 2, 0.5), *tied_rows]


def test_anonymity_groups_require_identical_quasi_identifiers(spark):
    rows = [
        ("1980", "f"),
        ("1980", "F"),
        ("1980", None),
        ("1980", None),
        ("1980", None),
    ]
    sizes_df = identity.compute_anonymity_group_sizes(
        make_patients(spark, "birth_date gender", *rows)
    )
    assert values(sizes_df) == [(1, 2, 2, 0.4), (3, 1, 3, 1.0)]


def test_risk_flag_has_true_false_and_null_segments(spark):
    cases = [(6.5, True), (math.nan, False), (6.4, False), (None, True)]
    rows = ({"hba1c": value, LABEL: label} for value, label in cases)
    cohort_df = create_literal_df(spark, rows, COHORT_FEATURES)
    segments_df = (
        segments.summarise_by_risk_flag(cohort_df)
        .filter("flag_name = 'is_diabetic'")
        .drop("flag_name")
    )
    assert values(segments_df) == [
        (None, 1, 1, 1.0),
        (False, 1, 0, 0.0),
        (True, 2, 1, 0.5),
    ]
