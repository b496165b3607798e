"""Parsers that map FHIR resources to silver table columns.

Each parser takes a batch or streaming bronze DataFrame and filters it to its own resource type.
JSON is parsed in the JVM, and only `current_patients` needs a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions import fhir
from wardlake.functions.clinical import is_chronic_prescription
from wardlake.functions.fhir import get_timestamp, get_reference_id, number, text
from wardlake.functions.times import iso_instant
from wardlake.operators.latest import latest_per_key
from wardlake.operators.projection import alias_columns
from wardlake.silver import shapes
from wardlake.silver.resources import case_by_resource_type, get_valid_resources

LINEAGE_COLUMNS = ("ingestion_timestamp", "batch_id")


def _coding_columns(system: str) -> dict[str, Column]:
    """Return the code and display of the coding held in the column named `system`."""
    return {
        f"{system}_{field}": text(F.col(system), field) for field in ("code", "display")
    }


def _reason_columns(resource: Column) -> dict[str, Column]:
    return {
        "reason_snomed": text(resource, "reasonCode[0].coding[0].code"),
        "reason_display": text(resource, "reasonCode[0].coding[0].display"),
    }


def parse_patient_versions(bronze: DataFrame) -> DataFrame:
    """Return one row per valid Patient resource. A patient may have multiple versions."""
    patient = F.col("resource")

    def find_first_containing(path: str, field: str, substring: str) -> Column:
        return fhir.find_first(
            patient, path, lambda x: fhir.get_as_text(x, field).contains(substring)
        )

    helper_columns = {
        "name": fhir.find_first(patient, "name", lambda x: x["use"] == "official"),
        "race": find_first_containing("extension", "url", "race"),
        "ethnicity": find_first_containing("extension", "url", "ethnicity"),
        "record_number": find_first_containing("identifier", "type", "MR"),
    }
    is_deceased = F.when(
        fhir.get_as_text(patient, "deceasedBoolean").isNull(),
        fhir.get_as_text(patient, "deceasedDateTime").isNotNull(),
    ).otherwise(fhir.get_boolean(patient, "deceasedBoolean"))
    columns = alias_columns(
        birth_date=text(patient, "birthDate"),
        gender=text(patient, "gender"),
        family_name=F.coalesce(text(F.col("name"), "family"), F.lit("")),
        given_name=F.coalesce(fhir.words(F.col("name"), "given"), F.lit("")),
        marital_status=text(patient, "maritalStatus.text"),
        race=text(F.col("race"), "valueString"),
        ethnicity=text(F.col("ethnicity"), "valueString"),
        city=text(patient, "address[0].city"),
        state=text(patient, "address[0].state"),
        country=text(patient, "address[0].country"),
        postal_code=text(patient, "address[0].postalCode"),
        mrn=text(F.col("record_number"), "value"),
        deceased=is_deceased,
        deceased_date=text(patient, "deceasedDateTime"),
        language=text(patient, "communication[0].language.text"),
        multiple_birth=fhir.get_boolean(patient, "multipleBirthBoolean"),
    )
    return (
        get_valid_resources(bronze, shapes.PATIENT_SCHEMA, "Patient")
        .withColumns(helper_columns)
        .select(
            "patient_id", *columns, "ingestion_timestamp", "source_file", "batch_id"
        )
    )


def current_patients(bronze: DataFrame) -> DataFrame:
    """Return the latest ingested version of each patient, with its `version_count`."""
    return latest_per_key(
        parse_patient_versions(bronze),
        ["patient_id"],
        ["ingestion_timestamp", "source_file"],
        version_count=F.count("*"),
    )


def conditions(bronze: DataFrame) -> DataFrame:
    """Parse conditions with SNOMED and ICD-10 codes. Dates stay strings to keep source precision."""
    condition = F.col("resource")
    helper_columns = {
        "snomed": fhir.find_coding(condition, "code", "snomed"),
        "icd10": fhir.find_coding(condition, "code", "icd"),
    }
    columns = alias_columns(
        condition_id=text(condition, "id"),
        patient_id=F.col("patient_id"),
        encounter_id=get_reference_id(condition, "encounter"),
        clinical_status=text(condition, "clinicalStatus.coding[0].code"),
        verification_status=text(condition, "verificationStatus.coding[0].code"),
        onset_date=text(condition, "onsetDateTime"),
        abatement_date=text(condition, "abatementDateTime"),
        recorded_date=text(condition, "recordedDate"),
        **_coding_columns("snomed"),
        **_coding_columns("icd10"),
        category=text(condition, "category[0].coding[0].display"),
    )
    valid_df = get_valid_resources(bronze, shapes.CONDITION_SCHEMA, "Condition")
    return valid_df.withColumns(helper_columns).select(*columns, *LINEAGE_COLUMNS)


def encounters(bronze: DataFrame) -> DataFrame:
    """Parse encounters with their class, provider, and start and end timestamps."""
    encounter = F.col("resource")
    columns = alias_columns(
        encounter_id=text(encounter, "id"),
        patient_id=F.col("patient_id"),
        status=text(encounter, "status"),
        class_code=text(encounter, "class.code"),
        type_display=text(encounter, "type[0].coding[0].display"),
        start_datetime=get_timestamp(encounter, "period.start"),
        end_datetime=get_timestamp(encounter, "period.end"),
        service_provider=text(encounter, "serviceProvider.display"),
        **_reason_columns(encounter),
        discharge_disposition=text(
            encounter, "hospitalization.dischargeDisposition.coding[0].display"
        ),
    )
    return get_valid_resources(bronze, shapes.ENCOUNTER_SCHEMA, "Encounter").select(
        *columns, *LINEAGE_COLUMNS
    )


def parse_medications(bronze: DataFrame, as_of: date) -> DataFrame:
    """Parse prescriptions with their RxNorm code and dosage, flagging those chronic on `as_of`."""
    request = F.col("resource")
    columns = {
        "medication_id": text(request, "id"),
        "patient_id": F.col("patient_id"),
        "encounter_id": get_reference_id(request, "encounter"),
        "status": text(request, "status"),
        "intent": text(request, "intent"),
        "authored_on": fhir.get_date(request, "authoredOn"),
        **_coding_columns("rxnorm"),
        "dosage_text": text(request, "dosageInstruction[0].text"),
        "route": text(request, "dosageInstruction[0].route.coding[0].display"),
        "frequency": text(request, "dosageInstruction[0].timing.code.text"),
        "prescriber_id": get_reference_id(request, "requester"),
        **_reason_columns(request),
    }
    return (
        get_valid_resources(
            bronze, shapes.MEDICATION_REQUEST_SCHEMA, "MedicationRequest"
        )
        .withColumn(
            "rxnorm", fhir.find_coding(request, "medicationCodeableConcept", "rxnorm")
        )
        .withColumns(columns)
        .select(
            *columns,
            is_chronic_prescription(as_of).alias("is_chronic"),
            *LINEAGE_COLUMNS,
        )
    )


def observations(
    bronze: DataFrame, carried: Sequence[str] = LINEAGE_COLUMNS
) -> DataFrame:
    """Parse results and vital signs, appending the `carried` passthrough columns from bronze.

    A reference range is kept only if every bound it specifies is numeric.
    """
    observation = F.col("resource")
    reference_range = fhir.at(observation, "referenceRange[0]")
    helper_columns = {
        "loinc": fhir.get_preferred_coding(observation, "code", "loinc"),
        "low": number(F.try_variant_get(reference_range["low"], "$.value", "variant")),
        "high": number(
            F.try_variant_get(reference_range["high"], "$.value", "variant")
        ),
    }

    def is_valid_bound(bound: str) -> Column:
        return F.col(bound).isNotNull() | ~fhir.is_non_empty(reference_range, bound)

    is_valid_range = is_valid_bound("low") & is_valid_bound("high")
    columns = alias_columns(
        observation_id=text(observation, "id"),
        patient_id=F.col("patient_id"),
        encounter_id=get_reference_id(observation, "encounter"),
        status=text(observation, "status"),
        category=text(observation, "category[0].coding[0].code"),
        **_coding_columns("loinc"),
        effective_datetime=get_timestamp(observation, "effectiveDateTime"),
        value_quantity=number(observation, "valueQuantity.value"),
        value_unit=text(observation, "valueQuantity.unit"),
        value_string=text(observation, "valueString"),
        value_code=text(observation, "valueCodeableConcept.coding[0].display"),
        interpretation=text(observation, "interpretation[0].coding[0].display"),
        reference_range_low=F.when(is_valid_range, F.col("low")),
        reference_range_high=F.when(is_valid_range, F.col("high")),
    )
    valid_df = get_valid_resources(bronze, shapes.OBSERVATION_SCHEMA, "Observation")
    return valid_df.withColumns(helper_columns).select(*columns, *carried)


def parse_observation_components(bronze: DataFrame) -> DataFrame:
    """Explode observations into one row per component, e.g. systolic and diastolic pressure."""
    observation = F.col("resource")
    component = F.col("part")
    return (
        get_valid_resources(bronze, shapes.OBSERVATION_COMPONENTS_SCHEMA, "Observation")
        .withColumn("parts", observation["component"])
        .select(
            *alias_columns(
                observation_id=text(observation, "id"),
                effective_datetime=get_timestamp(observation, "effectiveDateTime"),
            ),
            "patient_id",
            "batch_id",
            "parts",
        )
        .select("*", F.posexplode("parts").alias("position", "part"))
        .withColumn("loinc", fhir.get_preferred_coding(component, "code", "loinc"))
        .select(
            "observation_id",
            "patient_id",
            "effective_datetime",
            "batch_id",
            *alias_columns(
                component_no=F.col("position") + 1,
                **_coding_columns("loinc"),
                value_quantity=number(component, "valueQuantity.value"),
                value_unit=text(component, "valueQuantity.unit"),
            ),
        )
    )


def procedures(bronze: DataFrame) -> DataFrame:
    """Parse procedures. The start is `performedPeriod.start`, falling back to `performedDateTime`."""
    procedure = F.col("resource")
    helper_columns = {
        "snomed": fhir.get_preferred_coding(procedure, "code", "snomed"),
        "start": F.coalesce(
            F.nullif(text(procedure, "performedPeriod.start"), F.lit("")),
            text(procedure, "performedDateTime"),
        ),
    }
    columns = alias_columns(
        procedure_id=text(procedure, "id"),
        patient_id=F.col("patient_id"),
        encounter_id=get_reference_id(procedure, "encounter"),
        status=text(procedure, "status"),
        **_coding_columns("snomed"),
        performed_start=iso_instant(F.col("start")),
        performed_end=get_timestamp(procedure, "performedPeriod.end"),
        **_reason_columns(procedure),
        body_site=text(procedure, "bodySite[0].coding[0].display"),
        outcome=text(procedure, "outcome.coding[0].display"),
    )
    valid_df = get_valid_resources(bronze, shapes.PROCEDURE_SCHEMA, "Procedure")
    return valid_df.withColumns(helper_columns).select(*columns, *LINEAGE_COLUMNS)


def other_records(bronze: DataFrame) -> DataFrame:
    """Parse diagnostic reports, allergies, immunizations and care plans into a common schema."""
    record = F.col("resource")
    first_category = F.try_variant_get(record["category"], "$[0]", fhir.CONCEPT)
    fields_by_type = {
        "DiagnosticReport": (record["code"], record["effectiveDateTime"]),
        "AllergyIntolerance": (record["code"], record["recordedDate"]),
        "Immunization": (record["vaccineCode"], record["occurrenceDateTime"]),
        "CarePlan": (first_category, record["created"]),
    }
    helper_columns = {
        "concept": case_by_resource_type(
            {name: concept for name, (concept, _) in fields_by_type.items()}
        ),
        "time": case_by_resource_type(
            {name: time for name, (_, time) in fields_by_type.items()}
        ),
    }
    columns = alias_columns(
        record_id=text(record, "id"),
        patient_id=F.col("patient_id"),
        encounter_id=get_reference_id(record, "encounter"),
        concept_code=text(F.col("concept"), "coding[0].code"),
        concept_display=text(F.col("concept"), "coding[0].display"),
        event_datetime=get_timestamp(F.col("time")),
    )
    valid_df = get_valid_resources(
        bronze, shapes.OTHER_RECORD_SCHEMA, *fhir.OTHER_TYPES
    )
    return valid_df.withColumns(helper_columns).select(
        "resource_type", *columns, "batch_id"
    )
