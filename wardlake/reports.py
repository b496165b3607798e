"""Registry of read-only reports that can be run against a store, keyed by name."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from wardlake.bronze import profile as bronze_profile
from wardlake.clock import Clock
from wardlake.gold import labs, population, readmission
from wardlake.governance import audit, grants, identity, lineage, masking
from wardlake.model import drift, explain, features, metrics, scoring, segments
from wardlake.model.forest import Forest
from wardlake.model.registry import READMISSION_MODEL, ModelRegistry
from wardlake.silver import parse
from wardlake.silver import profile as silver_profile
from wardlake.sources.schemas import CLINICAL_ENTITIES, ENCOUNTER_LINKED_ENTITIES
from wardlake.sources.store import Store


class ReportInputs:
    """Lazy access to the store tables that reports read.

    `other` is the Parquet path of the external table that some reports require.
    """

    def __init__(self, store: Store, clock: Clock, other: str | None = None):
        self.store = store
        self.silver = store.silver
        self.today = clock.today
        self._other = other

    def silver_tables(self, entities: Sequence[str]) -> dict[str, DataFrame]:
        return {entity: self.silver(entity) for entity in entities}

    def audit_log(self) -> DataFrame:
        return audit.AuditLog(self.store).read()

    def cohort(self) -> DataFrame:
        return self.store.gold("patient_features")

    def matrix_and_forest(
        self, *passthrough_columns: Column | str
    ) -> tuple[DataFrame, Forest]:
        model = ModelRegistry(self.store).load(READMISSION_MODEL)
        return model.encoding.apply(self.cohort(), *passthrough_columns), model.forest

    def verdicts(self, *passthrough_columns: Column) -> DataFrame:
        scored_df = scoring.score(
            *self.matrix_and_forest(features.LABEL, *passthrough_columns)
        )
        return scoring.with_prediction(scored_df)

    def other(self, description: str) -> DataFrame:
        if not self._other:
            raise ValueError(
                f"this report needs the path of a table with {description}"
            )
        return self.store.spark.read.parquet(self._other)


REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    # Loads
    "bronze_landing": lambda data: bronze_profile.validate_landing(data.store),
    "repeated_ids": lambda data: bronze_profile.find_duplicate_ids(data.store.bronze()),
    "field_drift": lambda data: bronze_profile.profile_schema_drift(
        data.store.bronze()
    ),
    "observation_parts": lambda data: parse.parse_observation_components(
        data.store.bronze("Observation")
    ),
    "load_tallies": lambda data: silver_profile.compute_load_counts(
        data.silver("observation"),
        data.silver("procedure"),
        data.silver("medication"),
        data.today,
    ),
    "orphan_records": lambda data: silver_profile.find_orphan_records(
        data.silver("patient"), data.silver_tables(CLINICAL_ENTITIES)
    ),
    "encounter_links": lambda data: silver_profile.count_encounter_links(
        data.silver("encounter"), data.silver_tables(ENCOUNTER_LINKED_ENTITIES)
    ),
    # Population
    "age_distribution": lambda data: population.compute_age_distribution(
        data.silver("patient"), data.today
    ),
    "top_conditions": lambda data: population.get_top_conditions(
        data.silver("condition"), data.silver("patient"), data.today
    ),
    "comorbidities": lambda data: population.compute_comorbidities(
        data.silver("condition"), data.silver("patient")
    ),
    "estimated_prevalence": lambda data: population.estimate_prevalence(
        data.silver("condition"), data.silver("patient")
    ),
    # Readmissions
    "readmission_gaps": lambda data: readmission.compute_record_gaps(
        data.silver("encounter")
    ),
    "readmission_chains": lambda data: readmission.find_chains(
        data.silver("encounter")
    ),
    "provider_readmissions": lambda data: readmission.compute_rates_by_provider_and_year(
        data.silver("encounter")
    ),
    "condition_readmissions": lambda data: population.compute_readmitted_share_by_condition(
        data.silver("condition"), data.silver("patient"), data.silver("encounter")
    ),
    # Labs
    "latest_results": lambda data: labs.get_latest_per_code(data.silver("observation")),
    "labs_at_discharge": lambda data: labs.get_labs_at_discharge(
        data.silver("encounter"), data.silver("observation")
    ),
    "abnormal_rates": lambda data: labs.compute_abnormal_rates(
        data.silver("observation")
    ),
    "tested_patients": lambda data: labs.estimate_tested_patients(
        data.silver("observation")
    ),
    "lab_quantiles": lambda data: labs.estimate_quantiles(data.silver("observation")),
    # Data protection
    "sensitive_accesses": lambda data: audit.get_sensitive_accesses(
        data.audit_log(), data.today
    ),
    "patient_data_users": lambda data: audit.get_patient_data_users(data.audit_log()),
    "grants": lambda data: grants.list_grants(data.store.spark),
    "grant_violations": lambda data: grants.find_violations(
        data.audit_log(), data.other("each user_name and group_name")
    ),
    "personal_data_reach": lambda data: lineage.find_downstream_tables(
        data.audit_log()
    ),
    "masking_leaks": lambda data: masking.find_all_leaks(data.store),
    "anonymity": lambda data: identity.compute_anonymity_group_sizes(
        data.silver("patient")
    ),
    "identity_clusters": lambda data: identity.cluster_identities(
        data.silver("patient")
    ),
    # Model
    "risk_flag_segments": lambda data: segments.summarise_by_risk_flag(data.cohort()),
    "feature_medians": lambda data: features.estimate_medians(data.cohort()),
    "feature_drift": lambda data: drift.feature_drift(
        data.other("the features of the baseline cohort"), data.cohort()
    ),
    "model_runs": lambda data: ModelRegistry(data.store).runs(),
    "class_report": lambda data: metrics.class_report(data.verdicts()),
    "thresholds": lambda data: metrics.threshold_report(data.verdicts()),
    "calibration": lambda data: metrics.calibration(
        data.verdicts(features.gender_or_unknown().alias("gender")), "gender"
    ),
    "contributions": lambda data: explain.contributions(*data.matrix_and_forest()),
    "contribution_bands": lambda data: explain.summarise_contributions_by_value(
        *data.matrix_and_forest()
    ),
    "feature_importance": lambda data: explain.compute_feature_importance(
        *data.matrix_and_forest()
    ),
    "riskiest_patients": lambda data: explain.explain_top_risk_patients(
        *data.matrix_and_forest()
    ),
    "waterfall": lambda data: explain.build_waterfall(*data.matrix_and_forest()),
}
