"""Export each patient's latest records as FHIR bundles for access requests and external systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.clock import Clock
from wardlake.functions import fhir, strict_json
from wardlake.functions.fhir import INGESTED_TYPES
from wardlake.governance.audit import READ, SERVICE_USER, AuditTrail
from wardlake.operators.latest import latest_per_key
from wardlake.operators.projection import alias_columns
from wardlake.operators.tally import MetricsCollector
from wardlake.operators.timeline import add_timeline_columns, add_balanced_slices
from wardlake.silver.resources import (
    case_by_resource_type,
    parse_resources,
    get_patient_reference_field,
)
from wardlake.sources.extract import Source
from wardlake.sources.scratch import materialize
from wardlake.sources.store import Store

PAGE_SIZE = 100

_BUNDLE_TEMPLATE = (
    '{"resourceType":"Bundle","type":"collection","entry":[{"resource":%s}]}'
)
_RESOURCE_SEPARATOR = '},{"resource":'
_REFERENCE_PREFIX = "^(urn:uuid:|Patient/)"


def export_bundles(
    store: Store,
    source: Source,
    output_path: str,
    clock: Clock,
    page_size: int = PAGE_SIZE,
    user: str = SERVICE_USER,
) -> DataFrame:
    """Write bundles as JSON Lines to the new directory `output_path` and read them back.

    Bronze reads are recorded in the audit log before any data is exported.
    """
    metrics = MetricsCollector()
    row_counts = {
        name.lower(): F.count_if(F.col("resource_type") == name)
        for name in INGESTED_TYPES
    }
    records = materialize(
        get_latest_records(metrics.watch(source.bronze(*INGESTED_TYPES), **row_counts))
    )
    reads = [
        (READ, "bronze", table, row_count)
        for table, row_count in metrics.result().items()
    ]
    AuditTrail(store, clock, "export_bundles", user).log(*reads)

    bundles = build_paged_bundles(records, page_size)
    bundles.write.json(output_path)
    return store.spark.read.options(**strict_json.OPTIONS).json(
        output_path, bundles.schema
    )


def get_latest_records(bronze: DataFrame) -> DataFrame:
    """Return the latest ingested version of each resource associated with a patient.

    Resources without an ID cannot be matched across versions, so they are deduplicated by a hash
    of their raw JSON.
    """

    def get_non_empty(path: str) -> Column:
        return F.nullif(fhir.string(F.col("resource"), path), F.lit(""))

    patient_id_by_type = {
        name: F.regexp_replace(
            get_non_empty(f"{get_patient_reference_field(name)}.reference"),
            _REFERENCE_PREFIX,
            "",
        )
        for name in INGESTED_TYPES
    }
    id_columns = alias_columns(
        patient_id=case_by_resource_type(
            patient_id_by_type | {"Patient": get_non_empty("id")}
        ),
        id=get_non_empty("id"),
        text_digest=F.when(F.isnull(get_non_empty("id")), F.sha2("raw_json", 256)),
    )
    order_by = ["ingestion_timestamp", "source_file", "raw_json"]
    versions = parse_resources(bronze, INGESTED_TYPES).select(
        *id_columns, "resource_type", *order_by
    )
    dedup_keys = ["patient_id", "resource_type", "id", "text_digest"]
    latest = latest_per_key(
        versions.filter(F.isnotnull("patient_id")), dedup_keys, order_by
    )
    return latest.select("patient_id", "resource_type", "raw_json")


def build_paged_bundles(records: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return (patient_id, page, entry_count, bundle_json) for patients with a Patient resource.

    The Patient resource comes first, then the rest ordered by type and raw JSON. Records are
    numbered in slices to mitigate skew, spreading a high-volume patient across multiple tasks.
    """
    if page_size < 1:
        raise ValueError("a page holds at least one resource")
    is_patient = F.col("resource_type") == "Patient"
    order_by = ["follows", "resource_type", "raw_json"]
    numbered_records = add_timeline_columns(
        add_balanced_slices(
            records.withColumn("follows", ~is_patient), "patient_id", order_by
        ),
        "patient_id",
        order_by,
        totals={"number": F.lit(1), "patient_resources": is_patient.cast("int")},
    )
    page = F.ceil(F.col("number") / page_size).cast("int")
    resources = F.sort_array(F.collect_list(F.struct("number", "raw_json")))["raw_json"]
    bundle_json = F.format_string(
        _BUNDLE_TEMPLATE, F.array_join(resources, _RESOURCE_SEPARATOR)
    )
    return (
        numbered_records.filter(F.col("patient_resources") > 0)
        .groupBy("patient_id", page.alias("page"))
        .agg(
            *alias_columns(
                entry_count=F.count("*").cast("int"), bundle_json=bundle_json
            )
        )
    )
