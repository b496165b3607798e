"""DDL schemas for the FHIR resource fields that silver reads. The parser skips all other fields."""

from wardlake.functions.fhir import CONCEPT, CONCEPT_TEXT, PERIOD, QUANTITY, REFERENCE

PATIENT_SCHEMA = f"""
    birthDate variant, gender variant, maritalStatus {CONCEPT_TEXT},
    name array<struct<use string, family variant, given array<variant>>>,
    extension array<struct<url string, valueString variant>>,
    address array<struct<city variant, state variant, country variant, postalCode variant>>,
    identifier array<struct<type variant, value variant>>,
    communication array<struct<language {CONCEPT_TEXT}>>,
    deceasedBoolean variant, deceasedDateTime variant, multipleBirthBoolean variant"""

CONDITION_SCHEMA = f"""
    clinicalStatus {CONCEPT}, verificationStatus {CONCEPT},
    code {CONCEPT}, category array<{CONCEPT}>,
    onsetDateTime variant, abatementDateTime variant, recordedDate variant"""

ENCOUNTER_SCHEMA = f"""
    status variant, class struct<code variant>, type array<{CONCEPT}>, period {PERIOD},
    serviceProvider struct<display variant>, reasonCode array<{CONCEPT}>,
    hospitalization struct<dischargeDisposition {CONCEPT}>"""

MEDICATION_REQUEST_SCHEMA = f"""
    status variant, intent variant, authoredOn variant, medicationCodeableConcept {CONCEPT},
    dosageInstruction array<struct<
        text variant, route {CONCEPT}, timing struct<code {CONCEPT_TEXT}>>>,
    requester {REFERENCE}, reasonCode array<{CONCEPT}>"""

OBSERVATION_SCHEMA = f"""
    status variant, category array<{CONCEPT}>, code {CONCEPT}, effectiveDateTime variant,
    valueQuantity {QUANTITY}, valueString variant, valueCodeableConcept {CONCEPT},
    interpretation array<{CONCEPT}>, referenceRange array<struct<low variant, high variant>>"""

OBSERVATION_COMPONENTS_SCHEMA = f"""
    effectiveDateTime variant, component array<struct<code {CONCEPT}, valueQuantity {QUANTITY}>>"""

PROCEDURE_SCHEMA = f"""
    status variant, code {CONCEPT}, performedPeriod {PERIOD}, performedDateTime variant,
    reasonCode array<{CONCEPT}>, bodySite array<{CONCEPT}>, outcome {CONCEPT}"""

# `category` is a variant: an array of strings in AllergyIntolerance, but of concepts in CarePlan.
OTHER_RECORD_SCHEMA = f"""
    code {CONCEPT}, vaccineCode {CONCEPT}, category variant,
    effectiveDateTime variant, recordedDate variant, occurrenceDateTime variant, created variant"""
