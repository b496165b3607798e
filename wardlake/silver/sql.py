"""DuckDB SQL reference implementations of the silver queries, used by tests to verify results."""

from wardlake.bronze.sql import CORE_TYPES, DOCUMENTS


def _extract_text(path: str, node: str = "doc") -> str:
    return f"({node} ->> '$.{path}')"


def _extract_reference_id(path: str) -> str:
    return (
        f"replace(coalesce({_extract_text(f'{path}.reference')}, ''), 'urn:uuid:', '')"
    )


def _find_first(path: str, predicate: str, node: str = "doc") -> str:
    return (
        f"list_filter(json_extract({node}, '$.{path}[*]'), lambda it: {predicate})[1]"
    )


def _find_coding(concept: str, system: str, node: str = "doc") -> str:
    return _find_first(
        f"{concept}.coding", f"contains(lower(it ->> 'system'), '{system}')", node
    )


def _find_coding_or_first(system: str, node: str = "doc") -> str:
    return f"coalesce({_find_coding('code', system, node)}, ({node} -> '$.code.coding[0]'))"


def _coding_columns(prefix: str, coding: str) -> str:
    return f"{coding} ->> 'code' AS {prefix}_code, {coding} ->> 'display' AS {prefix}_display"


def _parse_timestamp(expr: str) -> str:
    return f"""try_cast({expr} || CASE length({expr})
        WHEN 4 THEN '-01-01T00:00:00Z' WHEN 7 THEN '-01T00:00:00Z' WHEN 10 THEN 'T00:00:00Z'
        WHEN 19 THEN 'Z' ELSE '' END AS TIMESTAMPTZ)"""


def _extract_number(path: str, node: str = "doc") -> str:
    return f"try_cast({_extract_text(path, node)} AS DOUBLE)"


def _resources_with_patient_id(
    resource_type: str, patient_field: str = "subject"
) -> str:
    return f"""(SELECT *, {_extract_reference_id(patient_field)} AS patient_id FROM ({DOCUMENTS})
        WHERE resource_type = '{resource_type}' AND patient_id <> '')"""


def _order_by_desc(columns: str) -> str:
    return ", ".join(f"{name.strip()} DESC NULLS LAST" for name in columns.split(","))


_REASON_COLUMNS = f"""{_extract_text("reasonCode[0].coding[0].code")} AS reason_snomed,
    {_extract_text("reasonCode[0].coding[0].display")} AS reason_display"""

_PATIENT_COLUMNS = """patient_id, birth_date, gender, family_name, given_name, marital_status, race,
    ethnicity, city, state, country, postal_code, mrn, deceased, deceased_date, language,
    multiple_birth, ingestion_timestamp, source_file, batch_id"""

_OFFICIAL_NAME = _find_first("name", "(it ->> 'use') = 'official'")

PATIENTS_WITH_VERSION_COUNT = f"""
SELECT *, count(*) OVER (PARTITION BY patient_id) AS version_count
FROM (
    SELECT {_extract_text("id")} AS patient_id,
           {_extract_text("birthDate")} AS birth_date,
           {_extract_text("gender")} AS gender,
           coalesce({_OFFICIAL_NAME} ->> 'family', '') AS family_name,
           coalesce(array_to_string({_OFFICIAL_NAME} ->> '$.given[*]', ' '), '') AS given_name,
           {_extract_text("maritalStatus.text")} AS marital_status,
           {_find_first("extension", "contains(it ->> 'url', 'race')")} ->> 'valueString' AS race,
           {_find_first("extension", "contains(it ->> 'url', 'ethnicity')")} ->> 'valueString'
               AS ethnicity,
           {_extract_text("address[0].city")} AS city,
           {_extract_text("address[0].state")} AS state,
           {_extract_text("address[0].country")} AS country,
           {_extract_text("address[0].postalCode")} AS postal_code,
           {_find_first("identifier", "contains(it ->> 'type', 'MR')")} ->> 'value' AS mrn,
           coalesce({_extract_text("deceasedBoolean")}::BOOLEAN, {_extract_text("deceasedDateTime")} IS NOT NULL)
               AS deceased,
           {_extract_text("deceasedDateTime")} AS deceased_date,
           {_extract_text("communication[0].language.text")} AS language,
           {_extract_text("multipleBirthBoolean")}::BOOLEAN AS multiple_birth,
           ingestion_timestamp, source_file, batch_id
    FROM ({DOCUMENTS})
    WHERE resource_type = 'Patient' AND patient_id IS NOT NULL)
QUALIFY 1 = row_number() OVER (
    PARTITION BY patient_id
    ORDER BY {_order_by_desc(f"ingestion_timestamp, source_file, {_PATIENT_COLUMNS}")})
"""

PATIENTS = f"SELECT {_PATIENT_COLUMNS} FROM ({PATIENTS_WITH_VERSION_COUNT})"

CONDITIONS = f"""
SELECT {_extract_text("id")} AS condition_id, patient_id, {_extract_reference_id("encounter")} AS encounter_id,
       {_extract_text("clinicalStatus.coding[0].code")} AS clinical_status,
       {_extract_text("verificationStatus.coding[0].code")} AS verification_status,
       {_extract_text("onsetDateTime")} AS onset_date,
       {_extract_text("abatementDateTime")} AS abatement_date,
       {_extract_text("recordedDate")} AS recorded_date,
       {_coding_columns("snomed", _find_coding("code", "snomed"))},
       {_coding_columns("icd10", _find_coding("code", "icd"))},
       {_extract_text("category[0].coding[0].display")} AS category,
       ingestion_timestamp, batch_id
FROM {_resources_with_patient_id("Condition")}
"""

ENCOUNTERS = f"""
SELECT {_extract_text("id")} AS encounter_id, patient_id,
       {_extract_text("status")} AS status,
       {_extract_text("class.code")} AS class_code,
       {_extract_text("type[0].coding[0].display")} AS type_display,
       {_parse_timestamp(_extract_text("period.start"))} AS start_datetime,
       {_parse_timestamp(_extract_text("period.end"))} AS end_datetime,
       {_extract_text("serviceProvider.display")} AS service_provider,
       {_REASON_COLUMNS},
       {_extract_text("hospitalization.dischargeDisposition.coding[0].display")} AS discharge_disposition,
       ingestion_timestamp, batch_id
FROM {_resources_with_patient_id("Encounter")}
"""

MEDICATIONS = f"""
SELECT {_extract_text("id")} AS medication_id, patient_id, {_extract_reference_id("encounter")} AS encounter_id,
       {_extract_text("status")} AS status,
       {_extract_text("intent")} AS intent,
       try_cast(left({_extract_text("authoredOn")} || '-01-01', 10) AS DATE) AS authored_on,
       {_coding_columns("rxnorm", _find_coding("medicationCodeableConcept", "rxnorm"))},
       {_extract_text("dosageInstruction[0].text")} AS dosage_text,
       {_extract_text("dosageInstruction[0].route.coding[0].display")} AS route,
       {_extract_text("dosageInstruction[0].timing.code.text")} AS frequency,
       {_extract_reference_id("requester")} AS prescriber_id,
       {_REASON_COLUMNS},
       status = 'active' AND DATE '2025-01-01' - authored_on > 90 AS is_chronic,
       ingestion_timestamp, batch_id
FROM {_resources_with_patient_id("MedicationRequest")}
"""

_INVALID_REFERENCE_RANGE = " OR ".join(
    f"({_extract_text(bound)} <> '{{}}' AND {_extract_number(f'{bound}.value')} IS NULL)"
    for bound in ("referenceRange[0].low", "referenceRange[0].high")
)

_OBSERVATION_COLUMNS = f"""
    {_extract_text("id")} AS observation_id, patient_id, {_extract_reference_id("encounter")} AS encounter_id,
    {_extract_text("status")} AS status,
    {_extract_text("category[0].coding[0].code")} AS category,
    {_coding_columns("loinc", _find_coding_or_first("loinc"))},
    {_parse_timestamp(_extract_text("effectiveDateTime"))} AS effective_datetime,
    {_extract_number("valueQuantity.value")} AS value_quantity,
    {_extract_text("valueQuantity.unit")} AS value_unit,
    {_extract_text("valueString")} AS value_string,
    {_extract_text("valueCodeableConcept.coding[0].display")} AS value_code,
    {_extract_text("interpretation[0].coding[0].display")} AS interpretation,
    if({_INVALID_REFERENCE_RANGE}, NULL, {_extract_number("referenceRange[0].low.value")}) AS reference_range_low,
    if({_INVALID_REFERENCE_RANGE}, NULL, {_extract_number("referenceRange[0].high.value")}) AS reference_range_high"""

OBSERVATIONS = f"""
SELECT {_OBSERVATION_COLUMNS}, ingestion_timestamp, batch_id FROM {_resources_with_patient_id("Observation")}
"""

DISTINCT_OBSERVATIONS = f"""
SELECT {_OBSERVATION_COLUMNS}
FROM (SELECT DISTINCT raw_json, doc, patient_id FROM {_resources_with_patient_id("Observation")})
"""

OBSERVATION_COMPONENTS = f"""
SELECT {_extract_text("id")} AS observation_id, patient_id,
       {_parse_timestamp(_extract_text("effectiveDateTime"))} AS effective_datetime,
       batch_id, component_no::INTEGER AS component_no,
       {_coding_columns("loinc", _find_coding_or_first("loinc", "part"))},
       {_extract_number("valueQuantity.value", "part")} AS value_quantity,
       {_extract_text("valueQuantity.unit", "part")} AS value_unit
FROM (
    SELECT *, unnest(parts) AS part, generate_subscripts(parts, 1) AS component_no
    FROM (SELECT *, json_extract(doc, '$.component[*]') AS parts FROM {_resources_with_patient_id("Observation")}))
"""

_PERFORMED_DATETIME = f"""coalesce(
    nullif({_extract_text("performedPeriod.start")}, ''), {_extract_text("performedDateTime")})"""

PROCEDURES = f"""
SELECT {_extract_text("id")} AS procedure_id, patient_id, {_extract_reference_id("encounter")} AS encounter_id,
       {_extract_text("status")} AS status,
       {_coding_columns("snomed", _find_coding_or_first("snomed"))},
       {_parse_timestamp(_PERFORMED_DATETIME)} AS performed_start,
       {_parse_timestamp(_extract_text("performedPeriod.end"))} AS performed_end,
       {_REASON_COLUMNS},
       {_extract_text("bodySite[0].coding[0].display")} AS body_site,
       {_extract_text("outcome.coding[0].display")} AS outcome,
       ingestion_timestamp, batch_id
FROM {_resources_with_patient_id("Procedure")}
"""

OTHER_RECORDS = " UNION ALL ".join(
    f"""
    SELECT resource_type, {_extract_text("id")} AS record_id, patient_id,
           {_extract_reference_id("encounter")} AS encounter_id,
           {_coding_columns("concept", f"(doc -> '$.{concept}.coding[0]')")},
           {_parse_timestamp(_extract_text(time_field))} AS event_datetime, batch_id
    FROM {_resources_with_patient_id(resource_type, patient_field)}"""
    for resource_type, patient_field, concept, time_field in (
        ("DiagnosticReport", "subject", "code", "effectiveDateTime"),
        ("AllergyIntolerance", "patient", "code", "recordedDate"),
        ("Immunization", "patient", "vaccineCode", "occurrenceDateTime"),
        ("CarePlan", "subject", "category[0]", "created"),
    )
)

REJECTED_ROWS = f"""
SELECT resource_type, resource_id,
       if(doc IS NULL, 'not_json_object', 'no_patient_id') AS reason,
       raw_json, source_file, batch_id
FROM ({DOCUMENTS})
WHERE resource_type IN ({CORE_TYPES})
  AND if(resource_type = 'Patient', {_extract_text("id")} IS NULL, {_extract_reference_id("subject")} = '')
"""


def _merged(
    target_table: str, source_query: str, key: str, columns: str, usable: str = "true"
) -> str:
    return f"""
    SELECT {columns},
           CASE WHEN is_stored THEN 'kept'
                WHEN bool_or(is_stored) OVER (PARTITION BY {key}) THEN 'updated'
                ELSE 'inserted' END AS merge_action
    FROM (SELECT {columns}, true AS is_stored FROM {target_table}
          UNION ALL SELECT {columns}, false FROM ({source_query}))
    WHERE {usable}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {key} ORDER BY {_order_by_desc(f"ingestion_timestamp, is_stored, {columns}")})
    """


MERGED_PATIENTS = _merged("silver_patient", PATIENTS, "patient_id", _PATIENT_COLUMNS)

MERGED_ENCOUNTERS = _merged(
    "silver_encounter",
    ENCOUNTERS,
    "encounter_id",
    """encounter_id, patient_id, status, class_code, type_display, start_datetime, end_datetime,
    service_provider, reason_snomed, reason_display, discharge_disposition, ingestion_timestamp,
    batch_id""",
    usable="encounter_id <> ''",
)

_STORED_OBSERVATION_COLUMNS = """observation_id, patient_id, encounter_id, status, category, loinc_code,
    loinc_display, effective_datetime, value_quantity, value_unit, value_string, value_code,
    interpretation, reference_range_low, reference_range_high, ingestion_timestamp, batch_id"""

LATEST_OBSERVATION_VERSIONS = f"""
SELECT {_STORED_OBSERVATION_COLUMNS}, count(*) OVER (PARTITION BY observation_id) AS version_count
FROM silver_observation
WHERE observation_id <> ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY observation_id
    ORDER BY {_order_by_desc(f"ingestion_timestamp, {_STORED_OBSERVATION_COLUMNS}")})
UNION ALL
SELECT {_STORED_OBSERVATION_COLUMNS}, 1 FROM silver_observation WHERE coalesce(observation_id, '') = ''
"""

LOAD_COUNTS = """
SELECT 'observation_category' AS measure, category AS measure_value, count(*) AS row_count
FROM silver_observation GROUP BY category
UNION ALL SELECT 'procedure_status', status, count(*) FROM silver_procedure GROUP BY status
UNION ALL SELECT 'medication_flag', 'all', count(*) FROM silver_medication
UNION ALL SELECT 'medication_flag', 'active', count(*) FROM silver_medication
          WHERE status = 'active'
UNION ALL SELECT 'medication_flag', 'chronic', count(*) FROM silver_medication
          WHERE status = 'active' AND DATE '2025-01-01' - authored_on > 90
"""

ORPHAN_RECORDS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, patient_id, count(*) AS row_count,
           min(batch_id) AS first_batch, max(batch_id) AS last_batch
    FROM silver_{table}
    WHERE patient_id NOT IN (SELECT patient_id FROM silver_patient)
    GROUP BY patient_id"""
    for table in ("condition", "encounter", "medication", "observation", "procedure")
)

ENCOUNTER_LINKS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, link_state, count(*) AS row_count
    FROM (
        SELECT CASE
            WHEN coalesce(encounter_id, '') = '' THEN 'no_link'
            WHEN EXISTS (FROM silver_encounter AS visit
                         WHERE visit.encounter_id = record.encounter_id
                           AND visit.patient_id = record.patient_id) THEN 'linked'
            WHEN encounter_id IN (SELECT encounter_id FROM silver_encounter) THEN 'other_patient'
            ELSE 'unknown_encounter' END AS link_state
        FROM silver_{table} AS record)
    GROUP BY link_state"""
    for table in ("condition", "medication", "observation", "procedure")
)
