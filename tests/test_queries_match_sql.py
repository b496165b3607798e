"""Every query that plain SQL can state returns the same rows as that SQL."""

from pathlib import Path

import pytest

from tests.support import assert_matches_sql
from wardlake.bronze import queries as bronze
from wardlake.bronze import sql as bronze_sql
from wardlake.gold import queries as gold
from wardlake.gold import sql as gold_sql
from wardlake.governance import queries as governance
from wardlake.governance import sql as governance_sql
from wardlake.model import queries as model
from wardlake.model import sql as model_sql
from wardlake.quality import queries as quality
from wardlake.quality import sql as quality_sql
from wardlake.session import map_in_parallel
from wardlake.silver import queries as silver
from wardlake.silver import sql as silver_sql
from wardlake.streaming import queries as streaming
from wardlake.streaming import sql as streaming_sql

REFERENCE_SQL = {
    bronze.ingest_new_files_only: bronze_sql.ROWS_PER_LOADED_FILE,
    bronze.quarantine_bundle_files: bronze_sql.SKIPPED_FILES,
    bronze.bundle_entry_census: bronze_sql.ENTRY_COUNTS_BY_TYPE,
    bronze.validate_bronze_landing: bronze_sql.LANDING_METRICS,
    bronze.duplicate_resource_ids: bronze_sql.DUPLICATE_IDS,
    bronze.bronze_field_drift: bronze_sql.SCHEMA_DRIFT,
    silver.build_silver_patient: silver_sql.PATIENTS,
    silver.build_silver_condition: silver_sql.CONDITIONS,
    silver.build_silver_encounter: silver_sql.ENCOUNTERS,
    silver.build_silver_medication: silver_sql.MEDICATIONS,
    silver.build_silver_observation: silver_sql.OBSERVATIONS,
    silver.build_silver_procedure: silver_sql.PROCEDURES,
    silver.flatten_other_resources: silver_sql.OTHER_RECORDS,
    silver.observation_components: silver_sql.OBSERVATION_COMPONENTS,
    silver.quarantine_bronze_rows: silver_sql.REJECTED_ROWS,
    silver.upsert_silver_patient: silver_sql.MERGED_PATIENTS,
    silver.upsert_silver_encounter: silver_sql.MERGED_ENCOUNTERS,
    silver.dedup_silver_observation: silver_sql.LATEST_OBSERVATION_VERSIONS,
    silver.silver_load_tallies: silver_sql.LOAD_COUNTS,
    silver.orphan_clinical_records: silver_sql.ORPHAN_RECORDS,
    silver.encounter_link_integrity: silver_sql.ENCOUNTER_LINKS,
    gold.gold_patient_summary: gold_sql.PATIENT_SUMMARY,
    gold.gold_patient_features: gold_sql.PATIENT_FEATURES,
    gold.gold_condition_prevalence: gold_sql.CONDITION_PREVALENCE,
    gold.gold_encounter_volume_monthly: gold_sql.ENCOUNTER_VOLUME,
    gold.gold_readmission_by_condition: gold_sql.READMISSION_BY_CONDITION,
    gold.refresh_patient_summary_incremental: gold_sql.REFRESHED_SUMMARY,
    gold.inpatient_readmission_gaps: gold_sql.RECORD_GAPS,
    gold.readmission_by_provider_year: gold_sql.READMISSION_BY_PROVIDER_AND_YEAR,
    gold.readmission_chains: gold_sql.READMISSION_CHAINS,
    gold.readmission_by_condition_corrected: gold_sql.READMITTED_SHARE_BY_CONDITION,
    gold.population_age_distribution: gold_sql.AGE_DISTRIBUTION,
    gold.top_conditions_by_age_band: gold_sql.TOP_CONDITIONS,
    gold.comorbidity_pairs: gold_sql.COMORBIDITIES,
    gold.latest_observation_per_code: gold_sql.LATEST_PER_CODE,
    gold.labs_at_discharge: gold_sql.LABS_AT_DISCHARGE,
    gold.abnormal_lab_rates: gold_sql.ABNORMAL_RATES,
    quality.check_bronze_quality: quality_sql.BRONZE_RESULTS,
    quality.check_silver_quality: quality_sql.SILVER_RESULTS,
    quality.check_gold_quality: quality_sql.GOLD_RESULTS,
    governance.mask_silver_patient: governance_sql.MASKED_PATIENTS,
    governance.mask_silver_medication: governance_sql.MASKED_MEDICATIONS,
    governance.masking_leak_scan: governance_sql.MASKING_LEAKS,
    governance.analyst_patient_summary: governance_sql.ANALYST_SUMMARY,
    governance.register_catalog_tables: governance_sql.CATALOG_INVENTORY,
    governance.export_patient_bundles: governance_sql.PATIENT_BUNDLES,
    governance.append_audit_log: governance_sql.AUDIT_LOG,
    governance.audit_sensitive_access_report: governance_sql.SENSITIVE_ACCESSES,
    governance.audit_patient_access_summary: governance_sql.PATIENT_DATA_USERS,
    governance.audit_grant_violations: governance_sql.GRANT_VIOLATIONS,
    governance.pii_lineage_reach: governance_sql.LINEAGE_REACH,
    governance.purge_expired_patients: governance_sql.PURGE_COUNTS,
    governance.reidentification_risk: governance_sql.ANONYMITY_GROUP_SIZES,
    governance.patient_identity_clusters: governance_sql.IDENTITY_CLUSTERS,
    model.risk_flag_segments: model_sql.RISK_FLAG_SEGMENTS,
    model.prepare_feature_matrix: model_sql.FEATURE_MATRIX,
    model.score_with_saved_model: model_sql.SCORES,
    model.cohort_feature_drift: model_sql.FEATURE_DRIFT,
    streaming.stream_silver_observation: silver_sql.DISTINCT_OBSERVATIONS,
    streaming.stream_patient_upsert: silver_sql.PATIENTS_WITH_VERSION_COUNT,
    streaming.stream_encounter_volume: gold_sql.ENCOUNTER_VOLUME_WITH_DISTINCT,
    streaming.stream_latest_labs: gold_sql.LATEST_LABS,
    streaming.stream_readmission_alerts: gold_sql.READMISSION_ALERTS,
    streaming.stream_sensitive_access_hourly: streaming_sql.SENSITIVE_ACCESS_HOURLY,
    streaming.stream_risk_scoring: model_sql.RISK_WORKLIST,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_its_sql(spark, extract, query):
    assert_matches_sql(query(spark, extract), REFERENCE_SQL[query], extract)


def test_the_queries_also_match_on_tables_with_nulls_and_repeats(spark, extract):
    odd = Path(extract).with_name("odd")
    if not odd.exists():
        pytest.skip("the samples hold no folder of odd tables")

    def compare(query) -> None:
        assert_matches_sql(query(spark, str(odd)), REFERENCE_SQL[query], str(odd))

    batch_queries = [
        query for query in REFERENCE_SQL if query.__module__ != streaming.__name__
    ]
    map_in_parallel(spark, compare, batch_queries)
