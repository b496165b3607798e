"""Data protection jobs and reports that run on an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.clock import parse_instant
from wardlake.functions.fhir import CORE_TYPES
from wardlake.gold.publish import GOLD_TABLES, GoldPublisher
from wardlake.governance import audit, grants, identity, lineage, retention
from wardlake.governance.catalog import Catalog
from wardlake.governance.export import export_bundles
from wardlake.governance.masking import PERSONAL_COLUMNS, find_all_leaks, publish_masked
from wardlake.governance.tags import annotate, describe_columns
from wardlake.operators.projection import union_with_label
from wardlake.session import map_in_parallel, run_in_parallel
from wardlake.sources.extract import EXTRACT_CLOCK, Extract
from wardlake.sources.schemas import ENTITIES
from wardlake.sources.store import Store

RETENTION_CUT_OFF = parse_instant("2020-01-01")
PIPELINE_USER = "pipeline_service_account"


def _read_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.to_log_entries(Extract(spark, data_dir).read("access_events"))


def _make_scratch_catalog(store: Store) -> Catalog:
    """Create a catalog that prefixes schemas with the scratch store's name to avoid collisions."""
    return Catalog(store, f"{store.root.name}_")


def mask_silver_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients with names and MRN hashed, and city and postal code dropped."""
    return publish_masked(Store.scratch(spark), Extract(spark, data_dir), "patient")


def mask_silver_medication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prescriptions with hashed prescriber ids, still usable as grouping and join keys."""
    return publish_masked(Store.scratch(spark), Extract(spark, data_dir), "medication")


def masking_leak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmasked columns that leak names, MRNs, addresses or prescriber ids."""
    return find_all_leaks(Extract(spark, data_dir))


def analyst_patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analyst view of the patient summary from masked patients."""
    catalog = _make_scratch_catalog(Store.scratch(spark))
    return catalog.publish_analyst_summary(Extract(spark, data_dir), EXTRACT_CLOCK)


def tag_and_comment_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate, write and register the tables with PII, and return their catalog column metadata."""
    catalog = _make_scratch_catalog(Store.scratch(spark))
    extract = Extract(spark, data_dir)

    def write_and_describe(entity: str) -> tuple[str, DataFrame]:
        annotated = annotate(extract.silver(entity, as_stored=True), entity)
        catalog.store.table("silver", entity).overwrite(annotated)
        return entity, describe_columns(catalog.register("silver", entity))

    descriptions = map_in_parallel(spark, write_and_describe, PERSONAL_COLUMNS)
    return union_with_label(dict(descriptions), "table_name")


def register_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register all three layers, and return each table's grants and row count."""
    extract = Extract(spark, data_dir)
    store = extract.copy_silver(*ENTITIES)
    run_in_parallel(
        spark,
        lambda: store.append_bronze(extract.bronze(*CORE_TYPES), "extract"),
        GoldPublisher(store, extract, EXTRACT_CLOCK).publish_all,
    )
    return _make_scratch_catalog(store).register_all()


def enforce_group_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request every table through `GuardedStore` and return each user's effective access."""
    store = Store.scratch(spark)
    extract = Extract(spark, data_dir)
    GoldPublisher(store, extract, EXTRACT_CLOCK).publish_all()
    tables_by_layer = {
        "bronze": map(str.lower, CORE_TYPES),
        "silver": ENTITIES,
        "gold": GOLD_TABLES,
    }
    table_names = [
        (layer, table) for layer, tables in tables_by_layer.items() for table in tables
    ]
    return grants.compute_effective_access(
        store, extract.read("group_members"), table_names, extract
    )


def audit_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build only the patient summary and features, and return the resulting audit log."""
    store = Store.scratch(spark)
    audit_trail = audit.AuditTrail(
        store, EXTRACT_CLOCK, "build_features", PIPELINE_USER
    )
    publisher = GoldPublisher(
        store, Extract(spark, data_dir), EXTRACT_CLOCK, audit_trail
    )
    publisher.patient_summary()
    publisher.patient_features()
    return audit.AuditLog(store).read()


def export_patient_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each patient's latest bronze records as paginated FHIR bundles."""
    store = Store.scratch(spark)
    output_path = (store.root / "export").path
    return export_bundles(store, Extract(spark, data_dir), output_path, EXTRACT_CLOCK)


def append_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the extract's access events to a new audit log and return the log."""
    audit_log = audit.AuditLog(Store.scratch(spark))
    audit_log.append(Extract(spark, data_dir).read("access_events"))
    return audit_log.read()


def audit_sensitive_access_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every access to bronze and silver in the last 30 days, newest first."""
    return audit.get_sensitive_accesses(
        _read_log_entries(spark, data_dir), EXTRACT_CLOCK.today
    )


def audit_patient_access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the access count and last access time for patient-level tables, by user and action."""
    return audit.get_patient_data_users(_read_log_entries(spark, data_dir))


def audit_grant_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged accesses that are not covered by any grant."""
    members = Extract(spark, data_dir).read("group_members")
    return grants.find_violations(_read_log_entries(spark, data_dir), members)


def pii_lineage_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tables that may contain data copied, directly or transitively, from PII columns."""
    return lineage.find_downstream_tables(_read_log_entries(spark, data_dir))


def purge_expired_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete long-inactive patients from copies of the silver tables and return the row counts."""
    store = Extract(spark, data_dir).copy_silver(*ENTITIES)
    return retention.purge(store, RETENTION_CUT_OFF, EXTRACT_CLOCK)


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many patients could be re-identified from the demographic columns in gold."""
    return identity.compute_anonymity_group_sizes(
        Extract(spark, data_dir).silver("patient")
    )


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient records that have different ids but belong to the same person."""
    return identity.cluster_identities(Extract(spark, data_dir).silver("patient"))
