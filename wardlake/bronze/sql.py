"""What the bronze queries return, stated plainly in DuckDB SQL. The tests compare the two."""

CORE_TYPES = "'Patient', 'Condition', 'Observation', 'MedicationRequest', 'Encounter', 'Procedure'"
_OTHER_TYPES = "'DiagnosticReport', 'AllergyIntolerance', 'Immunization', 'CarePlan'"
INGESTED_TYPES = f"{CORE_TYPES}, {_OTHER_TYPES}"

_FILES = """
    SELECT *, CASE
        WHEN contains(file_path, '/') OR NOT ends_with(file_path, '.json') THEN 'not_scanned'
        WHEN NOT json_valid(content) THEN 'invalid_json'
        WHEN (content ->> '$.resourceType') IS DISTINCT FROM 'Bundle' THEN 'not_bundle'
    END AS reason
    FROM bundle_files"""

_ENTRIES = f"""
    SELECT *, resource ->> '$.resourceType' AS resource_type
    FROM (
        SELECT file_path, modified_at,
               unnest(CASE WHEN reason IS NULL THEN json_extract(content, '$.entry[*]') END)
                   -> '$.resource' AS resource
        FROM ({_FILES}))"""

SKIPPED_FILES = f"""
SELECT file_path, reason, strlen(content) AS content_bytes FROM ({_FILES}) WHERE reason IS NOT NULL
"""

ENTRY_COUNTS_BY_TYPE = f"""
SELECT resource_type, count(*) AS entry_count, count(DISTINCT file_path) AS file_count,
       coalesce(resource_type IN ({INGESTED_TYPES}), false) AS ingested
FROM ({_ENTRIES})
GROUP BY resource_type
"""

ROWS_PER_LOADED_FILE = f"""
SELECT file_path AS source_file, resource_type,
       CASE WHEN modified_at < TIMESTAMPTZ '2024-12-16 00:00:00+00'
            THEN '20241216_000000' ELSE '20250101_000000' END AS batch_id,
       count(*) AS row_count
FROM ({_ENTRIES})
WHERE resource_type IN ({INGESTED_TYPES})
GROUP BY ALL
"""

LANDING_METRICS = f"""
SELECT resource_type,
       count(raw_json) AS row_count,
       count(raw_json) FILTER (coalesce(resource_id, '') = '') AS missing_ids,
       count(DISTINCT batch_id) AS batch_count,
       count(raw_json) FILTER (NOT json_valid(raw_json)) AS invalid_json
FROM (SELECT unnest([{CORE_TYPES}]) AS resource_type)
LEFT JOIN bronze_resources USING (resource_type)
GROUP BY resource_type
"""

DUPLICATE_IDS = """
SELECT resource_type, batch_id, resource_id, count(*) AS row_count,
       count(DISTINCT raw_json) AS version_count, count(DISTINCT source_file) AS file_count
FROM bronze_resources
GROUP BY ALL
HAVING count(*) > 1
"""

# Bronze rows with `doc`, their JSON object, or null if they do not hold one.
DOCUMENTS = """
    SELECT *, CASE WHEN json_valid(raw_json)
                   THEN CASE WHEN json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END END AS doc
    FROM bronze_resources"""

SCHEMA_DRIFT = f"""
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY resource_type) AS type_rows
    FROM ({DOCUMENTS})
    WHERE doc IS NOT NULL)
SELECT resource_type, field_name, count(*) AS row_count, count(*) / max(type_rows) AS row_share,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS field_name FROM objects)
GROUP BY resource_type, field_name
"""
