"""Schema definitions for job input tables."""

from __future__ import annotations

_LINEAGE_SCHEMA = (
    "ingestion_timestamp string, batch_id string, silver_timestamp timestamp"
)

BUNDLE_FILES = "file_path string, modified_at timestamp, content string"

BRONZE = """
    resource_id string, resource_type string, raw_json string, ingestion_timestamp string,
    source_file string, batch_id string"""

SILVER = {
    "patient": """
        patient_id string, birth_date string, gender string, family_name string, given_name string,
        marital_status string, race string, ethnicity string, city string, state string,
        country string, postal_code string, mrn string, deceased boolean, deceased_date string,
        language string, multiple_birth boolean, ingestion_timestamp string, source_file string,
        batch_id string, silver_timestamp timestamp""",
    "condition": f"""
        condition_id string, patient_id string, encounter_id string, clinical_status string,
        verification_status string, onset_date string, abatement_date string, recorded_date string,
        snomed_code string, snomed_display string, icd10_code string, icd10_display string,
        category string, {_LINEAGE_SCHEMA}""",
    "encounter": f"""
        encounter_id string, patient_id string, status string, class_code string,
        type_display string, start_datetime timestamp, end_datetime timestamp,
        service_provider string, reason_snomed string, reason_display string,
        discharge_disposition string, {_LINEAGE_SCHEMA}""",
    "medication": f"""
        medication_id string, patient_id string, encounter_id string, status string, intent string,
        authored_on date, rxnorm_code string, rxnorm_display string, dosage_text string,
        route string, frequency string, prescriber_id string, reason_snomed string,
        reason_display string, {_LINEAGE_SCHEMA}""",
    "observation": f"""
        observation_id string, patient_id string, encounter_id string, status string,
        category string, loinc_code string, loinc_display string, effective_datetime timestamp,
        value_quantity double, value_unit string, value_string string, value_code string,
        interpretation string, reference_range_low double, reference_range_high double,
        {_LINEAGE_SCHEMA}""",
    "procedure": f"""
        procedure_id string, patient_id string, encounter_id string, status string,
        snomed_code string, snomed_display string, performed_start timestamp,
        performed_end timestamp, reason_snomed string, reason_display string, body_site string,
        outcome string, {_LINEAGE_SCHEMA}""",
}

ENTITIES = tuple(SILVER)
CLINICAL_ENTITIES = tuple(entity for entity in ENTITIES if entity != "patient")
# Entities that are recorded during an encounter and reference it by `encounter_id`.
ENCOUNTER_LINKED_ENTITIES = tuple(
    entity for entity in CLINICAL_ENTITIES if entity != "encounter"
)

COHORT_FEATURES = """
    patient_id string, age int, gender string, country string, active_condition_count bigint,
    unique_diagnosis_count bigint, total_encounters bigint, inpatient_count bigint,
    emergency_count bigint, avg_los_days double, total_medication_count bigint,
    active_medication_count bigint, chronic_medication_count bigint,
    unique_medication_count bigint, hba1c double, bmi double, systolic_bp double,
    diastolic_bp double, cholesterol double, egfr double, blood_glucose double,
    total_procedure_count bigint, surgical_procedure_count bigint, has_dialysis boolean,
    readmitted_30d boolean"""

MODEL_TREES = """
    tree_id bigint, left_child array<int>, right_child array<int>, split_feature array<string>,
    threshold array<double>, leaf_value array<double>, cover array<double>"""

ACCESS_EVENTS = """
    event_timestamp timestamp, user_name string, action string, catalog_name string,
    schema_name string, table_name string, row_count bigint, query_text string, session_id string,
    notes string"""

GROUP_MEMBERS = "user_name string, group_name string"
