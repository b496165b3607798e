"""Bronze row parsing and validation. A valid row holds a JSON object with a patient id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions import fhir, strict_json
from wardlake.functions.fhir import REFERENCE
from wardlake.operators.projection import with_column_once

# These types reference their patient in the `patient` field; the others use `subject`.
_TYPES_WITH_PATIENT_FIELD = ("AllergyIntolerance", "Immunization")
_ID_FIELDS_SCHEMA = (
    f"id variant, subject {REFERENCE}, patient {REFERENCE}, encounter {REFERENCE}"
)


def get_patient_reference_field(resource_type: str) -> str:
    """Return the name of the patient reference field for this resource type."""
    return "patient" if resource_type in _TYPES_WITH_PATIENT_FIELD else "subject"


def _extract_patient_id(resource: Column, resource_type: str) -> Column:
    if resource_type == "Patient":
        return fhir.text(resource, "id")
    return F.nullif(
        fhir.get_reference_id(resource, get_patient_reference_field(resource_type)),
        F.lit(""),
    )


def case_by_resource_type(exprs_by_type: dict[str, Column]) -> Column:
    """Select the expression that matches each row's resource type."""
    return F.coalesce(
        *(
            F.when(F.col("resource_type") == name, expr)
            for name, expr in exprs_by_type.items()
        )
    )


def parse_resources(
    bronze: DataFrame, resource_types: Sequence[str], schema: str = ""
) -> DataFrame:
    """Filter to `resource_types` and add the parsed `resource` and `patient_id`; either may be null.

    The resource holds its id, its patient and encounter references, and the fields in `schema` (DDL).
    """
    strict_json.allow_duplicate_keys(bronze.sparkSession)
    resource = strict_json.parse_object(
        F.col("raw_json"),
        f"{_ID_FIELDS_SCHEMA}, {schema}" if schema else _ID_FIELDS_SCHEMA,
    )
    parsed_df = with_column_once(
        bronze.filter(F.col("resource_type").isin(*resource_types)),
        "resource",
        resource,
    )
    patient_id_by_type = {
        name: _extract_patient_id(F.col("resource"), name) for name in resource_types
    }
    return with_column_once(
        parsed_df, "patient_id", case_by_resource_type(patient_id_by_type)
    )


def get_valid_resources(
    bronze: DataFrame, schema: str, *resource_types: str
) -> DataFrame:
    return parse_resources(bronze, resource_types, schema).filter(
        F.col("patient_id").isNotNull()
    )


def get_rejected_resources(bronze: DataFrame) -> DataFrame:
    """Return core-type rows that `get_valid_resources` excludes, with the reason and lineage."""
    reason = F.when(F.col("resource").isNull(), "not_json_object").otherwise(
        "no_patient_id"
    )
    return (
        parse_resources(bronze, fhir.CORE_TYPES)
        .filter(F.col("patient_id").isNull())
        .withColumn("reason", reason)
        .select(
            "resource_type",
            "resource_id",
            "reason",
            "raw_json",
            "source_file",
            "batch_id",
        )
    )
