"""Silver jobs that run on an extract. Each returns its output table without the load timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.silver import merge, parse, profile
from wardlake.silver.history import publish_patient_history
from wardlake.silver.load import LOAD_TIMESTAMP_COLUMN, SilverLoader, quarantine_rows
from wardlake.sources.extract import EXTRACT_CLOCK, Extract
from wardlake.sources.schemas import CLINICAL_ENTITIES, ENCOUNTER_LINKED_ENTITIES
from wardlake.sources.store import Store


def _load_entity(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    store = Store.scratch(spark)
    SilverLoader(store, Extract(spark, data_dir), EXTRACT_CLOCK).load(entity)
    return store.silver(entity, as_stored=True).drop(LOAD_TIMESTAMP_COLUMN)


def build_silver_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the patient table with the latest version of each patient."""
    return _load_entity(spark, data_dir, "patient")


def patient_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of patient demographics, with each version's changed columns."""
    return publish_patient_history(Store.scratch(spark), Extract(spark, data_dir))


def build_silver_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the condition table with SNOMED and ICD-10 codes."""
    return _load_entity(spark, data_dir, "condition")


def build_silver_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the encounter table with parsed start and end timestamps."""
    return _load_entity(spark, data_dir, "encounter")


def build_silver_medication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the medication table with chronic prescriptions flagged."""
    return _load_entity(spark, data_dir, "medication")


def build_silver_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the observation table of lab results, vital signs and findings."""
    return _load_entity(spark, data_dir, "observation")


def build_silver_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the procedure table with parsed timestamps."""
    return _load_entity(spark, data_dir, "procedure")


def flatten_other_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten diagnostic reports, allergies, immunizations and care plans into one table."""
    return _load_entity(spark, data_dir, "other_records")


def observation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per component of multi-component observations, such as blood pressure."""
    return parse.parse_observation_components(
        Extract(spark, data_dir).bronze("Observation")
    )


def quarantine_bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bronze rows rejected during parsing, with the rejection reason."""
    return quarantine_rows(Store.scratch(spark), Extract(spark, data_dir))


def _with_merge_actions(
    df: DataFrame, actions_df: DataFrame, join_key: str
) -> DataFrame:
    return (
        df.drop(LOAD_TIMESTAMP_COLUMN)
        .join(actions_df, join_key, "left")
        .fillna({"merge_action": merge.KEPT})
    )


def upsert_silver_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze into a copy of the patient table and return it with `merge_action` per row."""
    extract = Extract(spark, data_dir)
    store = extract.copy_silver("patient")
    actions_df = merge.merge_patients(store, extract.bronze("Patient"), EXTRACT_CLOCK)
    return _with_merge_actions(store.silver("patient"), actions_df, "patient_id")


def upsert_silver_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze into a copy of the encounter table and return it with `merge_action` per row."""
    extract = Extract(spark, data_dir)
    store = extract.copy_silver("encounter")
    actions_df = merge.merge_encounters(
        store, extract.bronze("Encounter"), EXTRACT_CLOCK
    )
    return _with_merge_actions(store.silver("encounter"), actions_df, "encounter_id")


def dedup_silver_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the observation table, keeping the latest version per id."""
    store = Extract(spark, data_dir).copy_silver("observation")
    return merge.deduplicate(store, "observation").drop(LOAD_TIMESTAMP_COLUMN)


def silver_load_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations by category, procedures by status, and all/active/chronic prescriptions."""
    read_silver = Extract(spark, data_dir).silver
    return profile.compute_load_counts(
        read_silver("observation"),
        read_silver("procedure"),
        read_silver("medication"),
        EXTRACT_CLOCK.today,
    )


def orphan_clinical_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient ids referenced by clinical records but missing from the patient table."""
    read_silver = Extract(spark, data_dir).silver
    clinical_dfs = {entity: read_silver(entity) for entity in CLINICAL_ENTITIES}
    return profile.find_orphan_records(read_silver("patient"), clinical_dfs)


def encounter_link_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clinical records by whether their encounter exists and belongs to the same patient."""
    read_silver = Extract(spark, data_dir).silver
    clinical_dfs = {entity: read_silver(entity) for entity in ENCOUNTER_LINKED_ENTITIES}
    return profile.count_encounter_links(read_silver("encounter"), clinical_dfs)
