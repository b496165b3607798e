"""DuckDB SQL reference implementations of the gold queries, used by tests to verify results."""

from wardlake.functions.clinical import KEY_LABS


def _day(timestamp: str) -> str:
    return f"timezone('UTC', {timestamp})::DATE"


def _month(timestamp: str) -> str:
    return f"strftime({_day(timestamp)}, '%Y-%m')"


def _rounded_ratio(numerator: str, denominator: str) -> str:
    """Build SQL to round a ratio to two decimals, half away from zero, using integer arithmetic."""
    return f"sign({numerator}) * ((200 * abs({numerator}) + {denominator}) // nullif(2 * {denominator}, 0)) / 100"


AGE = r"""CASE WHEN regexp_full_match(birth_date, '\d{4}-\d\d-\d\d')
    THEN 2024 - year(try_cast(birth_date AS DATE)) + ends_with(birth_date, '-01-01')::INTEGER
    END::INTEGER"""

_AGE_BAND = f"CASE WHEN {AGE} BETWEEN 0 AND 120 THEN {AGE} // 10 * 10 END"
_ALL_PATIENTS = "(SELECT count(*) FROM silver_patient)"

RECORD_GAPS = f"""
SELECT *, days_to_readmit <= 30 AS readmitted_30d
FROM (
    SELECT patient_id, row_number() OVER history AS stay_no, encounter_id, start_datetime,
           end_datetime, lead(start_datetime) OVER history AS next_admit,
           ({_day("next_admit")} - {_day("end_datetime")})::INTEGER AS days_to_readmit
    FROM silver_encounter
    WHERE class_code = 'IMP'
    WINDOW history AS (
        PARTITION BY patient_id
        ORDER BY start_datetime NULLS FIRST, end_datetime NULLS FIRST, encounter_id NULLS FIRST))
"""

PATIENT_SUMMARY = f"""
WITH diagnoses AS (
    SELECT patient_id, count(*) AS records, count(*) FILTER (clinical_status = 'active') AS active,
           list_sort(list_distinct(list(snomed_display))) AS displays,
           count(DISTINCT snomed_code) AS codes
    FROM silver_condition GROUP BY patient_id),
visits AS (
    SELECT patient_id, count(*) AS records,
           count(*) FILTER (class_code = 'IMP') AS inpatient,
           count(*) FILTER (class_code = 'EMER') AS emergency,
           count(*) FILTER (class_code = 'AMB') AS outpatient,
           max(start_datetime) AS latest, min(start_datetime) AS earliest,
           {_rounded_ratio("sum(duration)", "(86400 * count(duration))")} AS mean_days
    FROM (SELECT *, (floor(epoch(end_datetime)) - floor(epoch(start_datetime)))::BIGINT AS duration
          FROM silver_encounter)
    GROUP BY patient_id),
readmissions AS (
    SELECT patient_id, min(days_to_readmit) AS gap
    FROM ({RECORD_GAPS}) WHERE readmitted_30d GROUP BY patient_id)
SELECT patient_id, birth_date, gender, country, deceased, deceased_date, race, ethnicity,
       {AGE} AS age,
       coalesce(diagnoses.records, 0) AS total_condition_count,
       coalesce(active, 0) AS active_condition_count,
       displays AS condition_list,
       coalesce(codes, 0) AS unique_diagnosis_count,
       coalesce(visits.records, 0) AS total_encounters,
       coalesce(inpatient, 0) AS inpatient_count,
       coalesce(emergency, 0) AS emergency_count,
       coalesce(outpatient, 0) AS outpatient_count,
       latest AS last_encounter_date, earliest AS first_encounter_date, mean_days AS avg_los_days,
       gap IS NOT NULL AS readmitted_30d, gap AS min_readmit_days
FROM silver_patient
LEFT JOIN diagnoses USING (patient_id)
LEFT JOIN visits USING (patient_id)
LEFT JOIN readmissions USING (patient_id)
"""

REFRESHED_SUMMARY = f"""
SELECT *, patient_id IN (
    SELECT patient_id FROM silver_condition WHERE ingestion_timestamp >= '2024-12'
    UNION SELECT patient_id FROM silver_encounter WHERE ingestion_timestamp >= '2024-12'
) AS refreshed
FROM ({PATIENT_SUMMARY})
"""

_LATEST_FIRST = (
    "effective_datetime DESC NULLS LAST, ingestion_timestamp DESC, value_quantity DESC"
)
_KEY_RESULTS = f"""(
    SELECT * FROM silver_observation
    WHERE value_quantity IS NOT NULL AND loinc_code IN {tuple(KEY_LABS.values())})"""
_LATEST_VALUES = ", ".join(
    f"first(value_quantity ORDER BY {_LATEST_FIRST}) FILTER (loinc_code = '{code}') AS {name}"
    for name, code in KEY_LABS.items()
)

LATEST_LABS = f"""
SELECT *, hba1c >= 6.5 AS is_diabetic, bmi >= 30 AS is_obese,
       systolic_bp >= 140 AS is_hypertensive, egfr < 60 AS has_ckd
FROM (SELECT patient_id, {_LATEST_VALUES} FROM {_KEY_RESULTS} GROUP BY patient_id)
"""

PATIENT_FEATURES = f"""
WITH drugs AS (
    SELECT patient_id, count(DISTINCT medication_id) AS ids, count(DISTINCT rxnorm_code) AS codes,
           count(*) FILTER (status = 'active') AS active,
           count(*) FILTER (status = 'active' AND DATE '2025-01-01' - authored_on > 90) AS chronic
    FROM silver_medication GROUP BY patient_id),
treatments AS (
    SELECT patient_id, count(*) AS records,
           count(*) FILTER (regexp_matches(
               lower(snomed_display), 'surgery|surgical|operation|excision|repair|replacement'
           )) AS surgical,
           bool_or(contains(lower(snomed_display), 'dialysis')) AS dialysis
    FROM silver_procedure GROUP BY patient_id)
SELECT patient_id, age, gender, country, active_condition_count, unique_diagnosis_count,
       total_encounters, inpatient_count, emergency_count, avg_los_days, readmitted_30d,
       coalesce(ids, 0) AS total_medication_count,
       coalesce(active, 0) AS active_medication_count,
       coalesce(chronic, 0) AS chronic_medication_count,
       coalesce(codes, 0) AS unique_medication_count,
       {", ".join(KEY_LABS)},
       coalesce(records, 0) AS total_procedure_count,
       coalesce(surgical, 0) AS surgical_procedure_count,
       coalesce(dialysis, false) AS has_dialysis,
       is_diabetic, is_obese, is_hypertensive, has_ckd, age >= 65 AS is_elderly
FROM ({PATIENT_SUMMARY})
LEFT JOIN drugs USING (patient_id)
LEFT JOIN ({LATEST_LABS}) USING (patient_id)
LEFT JOIN treatments USING (patient_id)
"""

CONDITION_PREVALENCE = f"""
SELECT *, {_rounded_ratio("100 * patient_count", _ALL_PATIENTS)} AS prevalence_pct
FROM (
    SELECT snomed_code, snomed_display, count(DISTINCT patient_id) AS patient_count
    FROM silver_condition WHERE snomed_display IS NOT NULL GROUP BY ALL)
"""

ENCOUNTER_VOLUME_WITH_DISTINCT = f"""
SELECT {_month("start_datetime")} AS year_month, class_code, count(*) AS encounter_count,
       count(DISTINCT encounter_id) AS distinct_encounters
FROM silver_encounter
GROUP BY ALL
"""

ENCOUNTER_VOLUME = (
    f"SELECT * EXCLUDE (distinct_encounters) FROM ({ENCOUNTER_VOLUME_WITH_DISTINCT})"
)

READMISSION_BY_CONDITION = f"""
SELECT *, {_rounded_ratio("100 * readmitted_count", "patient_count")} AS readmission_rate_pct
FROM (
    SELECT snomed_code, snomed_display, count(DISTINCT patient_id) AS patient_count,
           count(*) FILTER (readmitted_30d) AS readmitted_count
    FROM silver_condition JOIN ({PATIENT_SUMMARY}) USING (patient_id)
    WHERE clinical_status = 'active'
    GROUP BY ALL)
WHERE patient_count >= 10
"""

_STAYS = f"""(
    SELECT *, coalesce(gap BETWEEN 0 AND 30, false) AS readmitted
    FROM (
        SELECT *, row_number() OVER history AS stay_no,
               lead(start_datetime) OVER history AS next_admit,
               ({_day("next_admit")} - {_day("end_datetime")})::INTEGER AS gap
        FROM (
            SELECT patient_id, start_datetime, max(end_datetime) AS end_datetime,
                   max(service_provider) AS service_provider
            FROM silver_encounter
            WHERE class_code = 'IMP' AND start_datetime IS NOT NULL
            GROUP BY patient_id, start_datetime)
        WINDOW history AS (PARTITION BY patient_id ORDER BY start_datetime)))"""

_ACTIVE_CODES = """(
    SELECT DISTINCT patient_id, snomed_code
    FROM silver_condition SEMI JOIN silver_patient USING (patient_id)
    WHERE clinical_status = 'active' AND snomed_code IS NOT NULL)"""

READMITTED_SHARE_BY_CONDITION = f"""
SELECT snomed_code, count(*) AS patient_count, count(readmitted) AS readmitted_count,
       100 * count(readmitted) / count(*) AS readmission_rate_pct
FROM {_ACTIVE_CODES}
LEFT JOIN (SELECT DISTINCT patient_id, readmitted FROM {_STAYS} WHERE readmitted) USING (patient_id)
GROUP BY snomed_code
HAVING count(*) >= 10
"""

READMISSION_BY_PROVIDER_AND_YEAR = f"""
SELECT service_provider, year({_day("end_datetime")})::INTEGER AS discharge_year,
       count(*) AS stay_count, count(*) FILTER (readmitted) AS readmitted_count,
       avg(readmitted::INTEGER) AS readmission_rate,
       avg(epoch(end_datetime) - epoch(start_datetime)) / 86400 AS avg_los_days
FROM {_STAYS}
WHERE end_datetime IS NOT NULL
GROUP BY ALL
"""

READMISSION_CHAINS = f"""
SELECT patient_id, min(start_datetime) AS chain_start,
       last(end_datetime ORDER BY start_datetime) AS chain_end, count(*) AS stay_count,
       max(gap) FILTER (readmitted) AS max_gap_days
FROM (
    SELECT *, sum((NOT readmitted)::INTEGER) OVER (
        PARTITION BY patient_id ORDER BY start_datetime DESC) AS chain_no
    FROM {_STAYS})
GROUP BY patient_id, chain_no
HAVING count(*) > 1
"""

READMISSION_ALERTS = f"""
SELECT patient_id, next_admit AS admitted_at, end_datetime AS previous_discharge,
       gap AS days_to_readmit
FROM {_STAYS}
WHERE readmitted
"""

LABS_AT_DISCHARGE = f"""
SELECT stay.patient_id, start_datetime, end_datetime, stay_no - 1 AS prior_stays, {_LATEST_VALUES},
       readmitted AS readmitted_30d
FROM {_STAYS} AS stay
LEFT JOIN {_KEY_RESULTS} AS lab
    ON lab.patient_id = stay.patient_id AND effective_datetime <= end_datetime
WHERE end_datetime IS NOT NULL
GROUP BY ALL
"""

LATEST_PER_CODE = f"""
SELECT patient_id, loinc_code, effective_datetime, value_quantity,
       count(*) OVER (PARTITION BY patient_id, loinc_code) AS result_count
FROM silver_observation
WHERE loinc_code IS NOT NULL AND value_quantity IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY patient_id, loinc_code ORDER BY {_LATEST_FIRST})
"""

ABNORMAL_RATES = f"""
WITH results AS (
    SELECT loinc_code, patient_id, {_month("effective_datetime")} AS year_month,
           nullif(value_quantity, 'NaN'::DOUBLE) AS measured,
           nullif(reference_range_low, 'NaN'::DOUBLE) AS low,
           nullif(reference_range_high, 'NaN'::DOUBLE) AS high,
           CASE WHEN measured < low THEN -1 WHEN measured > high THEN 1 ELSE 0 END AS side
    FROM silver_observation)
SELECT loinc_code, year_month, count(*) AS result_count,
       count(*) FILTER (side < 0) AS low_count, count(*) FILTER (side > 0) AS high_count,
       count(DISTINCT patient_id) FILTER (side <> 0) AS abnormal_patients,
       avg(abs(side)) AS abnormal_rate
FROM results
WHERE loinc_code IS NOT NULL AND year_month IS NOT NULL AND measured IS NOT NULL
  AND coalesce(low, high) IS NOT NULL
GROUP BY ALL
"""

AGE_DISTRIBUTION = f"""
SELECT age_band, gender, count(*) AS patient_count, count(*) FILTER (deceased) AS deceased_count,
       count(*) / {_ALL_PATIENTS} AS population_share
FROM (SELECT *, {_AGE_BAND} AS age_band FROM silver_patient)
GROUP BY age_band, gender
"""

TOP_CONDITIONS = f"""
WITH banded AS (
    SELECT *, count(*) OVER (PARTITION BY age_band) AS band_size
    FROM (SELECT patient_id, {_AGE_BAND} AS age_band FROM silver_patient)),
counted AS (
    SELECT age_band, band_size, snomed_code, count(DISTINCT patient_id) AS patient_count
    FROM banded JOIN silver_condition USING (patient_id)
    WHERE age_band IS NOT NULL AND snomed_code IS NOT NULL
    GROUP BY ALL)
SELECT age_band,
       row_number() OVER (PARTITION BY age_band ORDER BY patient_count DESC, snomed_code)::INTEGER
           AS condition_rank,
       snomed_code, patient_count, patient_count / band_size AS band_share
FROM counted
QUALIFY condition_rank <= 10
"""

COMORBIDITIES = f"""
WITH held AS (SELECT *, count(*) OVER (PARTITION BY snomed_code) AS holders FROM {_ACTIVE_CODES})
SELECT a.snomed_code AS code_a, b.snomed_code AS code_b, count(*) AS patient_count,
       a.holders AS patients_a, b.holders AS patients_b,
       count(*) * {_ALL_PATIENTS} / (a.holders * b.holders) AS lift
FROM held AS a JOIN held AS b ON a.patient_id = b.patient_id AND a.snomed_code < b.snomed_code
GROUP BY code_a, code_b, patients_a, patients_b
HAVING count(*) >= 10
"""
