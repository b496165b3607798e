"""Column expressions for extracting values from parsed FHIR resources.

A resource is a struct whose scalar fields are variants, which preserves their JSON types. Paths
use the notation of the FHIR specification, such as `reasonCode[0].coding[0].code`. A path that is
missing, holds JSON null or does not match the expected schema returns null.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.times import iso_day, iso_instant

# Core resource types have their own silver table; the others are only stored in bronze.
CORE_TYPES = (
    "Patient",
    "Condition",
    "Observation",
    "MedicationRequest",
    "Encounter",
    "Procedure",
)
OTHER_TYPES = ("DiagnosticReport", "AllergyIntolerance", "Immunization", "CarePlan")
INGESTED_TYPES = CORE_TYPES + OTHER_TYPES

# Schemas of common FHIR data types, pruned to the fields that the silver tables use.
CONCEPT = "struct<coding array<struct<system string, code variant, display variant>>>"
CONCEPT_TEXT = "struct<text variant>"
REFERENCE = "struct<reference variant>"
PERIOD = "struct<start variant, end variant>"
QUANTITY = "struct<value variant, unit variant>"

_REFERENCE_PREFIX = "urn:uuid:"
_DECIMAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def at(node: Column, path: str) -> Column:
    for segment in re.findall(r"\w+", path):
        node = F.get(node, int(segment)) if segment.isdigit() else node[segment]
    return node


def get_as_text(node: Column, path: str) -> Column:
    """Return the value at `path` as a string, serializing objects and arrays as JSON."""
    return at(node, path).try_cast("string")


def string(node: Column, path: str = "") -> Column:
    """Return the JSON string at `path`, or null for other types (only strings cast to binary)."""
    return at(node, path).try_cast("binary").cast("string")


def text(node: Column, path: str = "") -> Column:
    """Return any scalar at `path` as a string, since source systems often leave codes unquoted.

    Objects and arrays return null.
    """
    serialized = get_as_text(node, path)
    return F.coalesce(
        string(node, path), F.when(serialized.rlike(r"^[^{\[]"), serialized)
    )


def words(node: Column, path: str) -> Column:
    """Join the elements of the array at `path` with spaces."""
    return F.array_join(F.transform(at(node, path), lambda word: text(word)), " ")


def get_boolean(node: Column, path: str) -> Column:
    """Return the JSON boolean at `path`. Strings and numbers are not coerced."""
    value = at(node, path)
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def number(node: Column, path: str = "") -> Column:
    """Parse a JSON number or decimal string as a double; "7,2" and "<0.5" return null."""
    value = get_as_text(node, path)
    return F.when(value.rlike(_DECIMAL), value.try_cast("double"))


def get_timestamp(node: Column, path: str = "") -> Column:
    return iso_instant(get_as_text(node, path))


def get_date(node: Column, path: str) -> Column:
    return iso_day(get_as_text(node, path))


def is_non_empty(node: Column, path: str) -> Column:
    """Check whether `path` holds a value other than null or an empty object, array or string."""
    return ~F.coalesce(get_as_text(node, path), F.lit("")).isin("", "{}", "[]")


def get_reference_id(node: Column, path: str) -> Column:
    """Return the target ID of a FHIR Reference, or '' if it is missing or not a string."""
    reference_id = F.replace(
        string(node, f"{path}.reference"), F.lit(_REFERENCE_PREFIX)
    )
    return F.coalesce(reference_id, F.lit(""))


def find_first(
    node: Column, path: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the first element of the array at `path` that satisfies `predicate`."""
    return F.get(F.filter(at(node, path), predicate), 0)


def find_coding(node: Column, concept_path: str, system: str) -> Column:
    """Return the concept's first coding whose system contains the lowercase substring `system`."""
    return find_first(
        node,
        f"{concept_path}.coding",
        lambda coding: F.lower(coding["system"]).contains(system),
    )


def get_preferred_coding(node: Column, concept_path: str, system: str) -> Column:
    """Like `find_coding`, but fall back to the concept's first coding in any system."""
    return F.coalesce(
        find_coding(node, concept_path, system), at(node, f"{concept_path}.coding[0]")
    )
