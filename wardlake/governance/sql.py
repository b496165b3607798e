"""What the governance queries return, stated plainly in DuckDB SQL. The tests compare the two."""

from wardlake.bronze.sql import DOCUMENTS, INGESTED_TYPES, LANDING_METRICS
from wardlake.gold import sql as gold

MASKED_PATIENTS = """
SELECT * EXCLUDE (city, postal_code) REPLACE (
    sha256(family_name) AS family_name, sha256(given_name) AS given_name, sha256(mrn) AS mrn)
FROM silver_patient
"""

MASKED_MEDICATIONS = """
SELECT * REPLACE (sha256(prescriber_id) AS prescriber_id) FROM silver_medication
"""

_PERSONAL_COLUMNS = ("family_name", "given_name", "mrn", "city", "postal_code")


def _build_leaks_query(table: str, personal: str, not_text: str) -> str:
    return rf"""(
    WITH texts AS (
        SELECT row_id, name, trim(regexp_replace(lower(value), '[^\pL\pM\pN]+', ' ', 'g')) AS words
        FROM (
            UNPIVOT (SELECT row_number() OVER () AS row_id, * EXCLUDE ({not_text}, silver_timestamp)
                     FROM silver_{table})
            ON COLUMNS(* EXCLUDE (row_id))))
    SELECT '{table}' AS table_name, personal.name AS personal_column,
           released.name AS released_column, count(*) AS leaking_rows,
           count(*) FILTER (length(personal.words) <= 2) AS short_value_rows,
           count(*) / (SELECT count(*) FROM silver_{table}) AS leaking_share
    FROM texts AS personal JOIN texts AS released USING (row_id)
    WHERE personal.name IN {personal} AND released.name NOT IN {personal} AND personal.words <> ''
      AND contains(' ' || released.words || ' ', ' ' || personal.words || ' ')
    GROUP BY 2, 3)"""


MASKING_LEAKS = f"""
{_build_leaks_query("patient", _PERSONAL_COLUMNS, "deceased, multiple_birth")}
UNION ALL {_build_leaks_query("medication", "('prescriber_id')", "authored_on")}
"""

ANALYST_SUMMARY = (
    f"SELECT * EXCLUDE (birth_date, race, ethnicity) FROM ({gold.PATIENT_SUMMARY})"
)

_TABLE_SIZES = [
    f"""SELECT 'bronze' AS schema_name, lower(resource_type) AS table_name, row_count
    FROM ({LANDING_METRICS})""",
    *(
        f"SELECT 'silver', '{name}', count(*) FROM silver_{name}"
        for name in (
            "patient",
            "condition",
            "encounter",
            "medication",
            "observation",
            "procedure",
        )
    ),
    *(
        f"SELECT 'gold', '{name}', count(*) FROM ({rows})"
        for name, rows in {
            "patient_summary": gold.PATIENT_SUMMARY,
            "patient_features": gold.PATIENT_FEATURES,
            "condition_prevalence": gold.CONDITION_PREVALENCE,
            "encounter_volume_monthly": gold.ENCOUNTER_VOLUME,
            "readmission_by_condition": gold.READMISSION_BY_CONDITION,
        }.items()
    ),
]

CATALOG_INVENTORY = f"""
SELECT schema_name, table_name, 'data_engineers' AS owner_group,
       table_name IN ('patient_summary', 'patient_features', 'condition_prevalence')
           AS analysts_can_read,
       row_count
FROM ({" UNION ALL ".join(_TABLE_SIZES)})
"""

AUDIT_LOG = """
SELECT event_timestamp, user_name, upper(action) AS action,
       coalesce(catalog_name, 'clinical') AS catalog_name, schema_name, table_name,
       row_count::VARCHAR AS row_count, left(sha256(nullif(query_text, '')), 16) AS query_hash,
       coalesce(session_id, 'local') AS session_id, notes
FROM access_events
"""

SENSITIVE_ACCESSES = f"""
SELECT event_timestamp, user_name, action, schema_name, table_name, row_count, notes
FROM ({AUDIT_LOG})
WHERE schema_name IN ('bronze', 'silver')
  AND event_timestamp >= TIMESTAMPTZ '2024-12-02 00:00:00+00'
"""

PATIENT_DATA_USERS = f"""
SELECT user_name, action, count(*) AS access_count, max(event_timestamp) AS last_access
FROM ({AUDIT_LOG})
WHERE table_name IN ('patient', 'patient_features', 'patient_summary')
GROUP BY ALL
"""

_GRANTED = f"""
SELECT *, CASE
    WHEN user_name IN (SELECT user_name FROM group_members WHERE group_name = 'data_engineers')
        THEN 'data_engineers'
    WHEN user_name IN (SELECT user_name FROM group_members WHERE group_name = 'analysts')
        AND action = 'READ' AND schema_name = 'gold' AND table_name IN (
            'patient_summary', 'patient_features', 'patient_risk_factors', 'condition_prevalence')
        THEN 'analysts'
    END AS granted_to
FROM (
    SELECT user_name, action, schema_name, table_name, count(*) AS request_count,
           min(event_timestamp) AS first_access, max(event_timestamp) AS last_access
    FROM ({AUDIT_LOG})
    WHERE schema_name IN ('bronze', 'silver', 'gold')
    GROUP BY ALL)
"""

GRANT_VIOLATIONS = f"""
SELECT user_name, action, schema_name, table_name, request_count AS violation_count, first_access,
       last_access
FROM ({_GRANTED})
WHERE granted_to IS NULL
"""

LINEAGE_REACH = f"""
WITH RECURSIVE uses AS (
    SELECT session_id, action, event_timestamp, schema_name || '.' || table_name AS full_name
    FROM ({AUDIT_LOG})
    WHERE session_id <> 'local' AND full_name IS NOT NULL),
feeds AS (
    SELECT DISTINCT r.full_name AS origin, w.full_name AS target
    FROM uses AS r JOIN uses AS w USING (session_id)
    WHERE r.action = 'READ' AND w.action = 'WRITE' AND r.event_timestamp <= w.event_timestamp),
reached(full_name, hops, nearest_source) USING KEY (full_name) AS (
    SELECT name, 0, name FROM (VALUES ('silver.patient'), ('silver.medication')) AS sources(name)
    UNION ALL
    SELECT target, min(hops) + 1, min(nearest_source)
    FROM reached JOIN feeds ON origin = full_name
    WHERE target NOT IN (SELECT full_name FROM recurring.reached)
    GROUP BY target)
SELECT * FROM reached
"""

_EXPIRED = """
    SELECT patient_id FROM silver_encounter SEMI JOIN silver_patient USING (patient_id)
    GROUP BY patient_id HAVING max(start_datetime) < TIMESTAMPTZ '2020-01-01 00:00:00+00'"""

PURGE_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, count(*) AS rows_before,
           count(*) FILTER (expired) AS rows_deleted, count(*) FILTER (NOT expired) AS rows_after
    FROM (SELECT patient_id IN ({_EXPIRED}) AS expired FROM silver_{name})"""
    for name in (
        "patient",
        "condition",
        "encounter",
        "medication",
        "observation",
        "procedure",
    )
)

ANONYMITY_GROUP_SIZES = """
SELECT group_size, count(*) AS group_count, sum(group_size)::BIGINT AS patient_count,
       sum(sum(group_size)) OVER (ORDER BY group_size) / (SELECT count(*) FROM silver_patient)
           AS cumulative_share
FROM (SELECT count(*) AS group_size FROM silver_patient
      GROUP BY birth_date, gender, country, race, ethnicity)
GROUP BY group_size
"""

IDENTITY_CLUSTERS = """
WITH RECURSIVE cleaned AS (
    SELECT patient_id, nullif(lower(trim(mrn, ' ')), '') AS mrn,
           nullif(lower(trim(family_name, ' ')), '') AS family_name,
           nullif(lower(trim(given_name, ' ')), '') AS given_name,
           nullif(lower(trim(birth_date, ' ')), '') AS birth_date
    FROM silver_patient),
links AS (
    SELECT a.patient_id AS origin, b.patient_id AS target
    FROM cleaned AS a JOIN cleaned AS b USING (mrn)
    UNION
    SELECT a.patient_id, b.patient_id
    FROM cleaned AS a JOIN cleaned AS b USING (family_name, given_name, birth_date)),
connected(patient_id, other) AS (
    SELECT patient_id, patient_id FROM cleaned
    UNION
    SELECT patient_id, target FROM connected JOIN links ON origin = other)
SELECT patient_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM connected
GROUP BY patient_id
"""


def _json_string(path: str) -> str:
    return f"nullif(if(json_type(doc, '$.{path}') = 'VARCHAR', doc ->> '$.{path}', NULL), '')"


PATIENT_BUNDLES = f"""
WITH named AS (
    SELECT *, {_json_string("id")} AS id,
           if(resource_type = 'Patient', id, regexp_replace(
               if(resource_type IN ('AllergyIntolerance', 'Immunization'),
                  {_json_string("patient.reference")}, {_json_string("subject.reference")}),
               '^(urn:uuid:|Patient/)', '')) AS patient_id
    FROM ({DOCUMENTS}) WHERE resource_type IN ({INGESTED_TYPES})),
kept AS (
    FROM named WHERE patient_id IN (SELECT id FROM named WHERE resource_type = 'Patient')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY patient_id, resource_type, id, if(id IS NULL, raw_json, '')
        ORDER BY ingestion_timestamp DESC, source_file DESC, raw_json DESC)),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id
        ORDER BY resource_type <> 'Patient', resource_type, raw_json) AS number
    FROM kept)
SELECT patient_id, (number - 1) // 100 + 1 AS page, count(*) AS entry_count,
       '{{"resourceType":"Bundle","type":"collection","entry":['
           || string_agg('{{"resource":' || raw_json || '}}', ',' ORDER BY number)
           || ']}}' AS bundle_json
FROM numbered
GROUP BY 1, 2
"""
