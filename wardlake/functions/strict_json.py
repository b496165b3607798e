"""Strict JSON parsing with Spark's built-in parsers.

Spark stops reading after the first value, so it accepts `{"a": 1} junk`. This module wraps the
input in an array with a sentinel as the second element. The sentinel is parsed at that position
only if the input is exactly one JSON value, so validation needs no second pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_END_SENTINEL = "wardlake:end-of-text"
_SENTINEL_OBJECT = f'{{"_end":"{_END_SENTINEL}"}}'
OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # An embedded attachment can exceed the default limit of 20 million characters.
    "maxStringLen": str(2**31 - 1),
}

_TEXT_MARK = "wardlake:guarded-text:"
_NUMBER_MARK = "wardlake:guarded-number:"
# In valid JSON, a quote that is followed by a brace cannot close a string.
_QUOTE_BEFORE_BRACE = r'"(?=(?: |\\[tnr]|\\u00(?:20|0[9aAdD]))*+(?:\{|\\u007[bB]))'
# Numbers whose digit count or exponent may exceed the precision or range of a double.
_HIGH_PRECISION_NUMBER = r"-?(?:[\d.]{17}|[\d.]++[eE][+-]?\d{3})"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}])"
_UP_TO_HIGH_PRECISION_NUMBER = rf'(?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_HIGH_PRECISION_NUMBER})[-\d][-+\d.eE]*+)*+'


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value for duplicate keys, which JSON permits but variants reject by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def from_json(text: Column | str, schema: str, **options: str) -> Column:
    """Call Spark's `from_json` with non-standard syntax disabled and no string length limit."""
    return F.from_json(text, schema, OPTIONS | options)


def _wrap_with_sentinel(text: Column, sentinel: str) -> Column:
    return F.concat(F.lit("["), text, F.lit(f",{sentinel}]"))


def is_valid_json(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value of any type. Never returns null."""
    values = from_json(_wrap_with_sentinel(text, f'"{_END_SENTINEL}"'), "array<string>")
    return F.get(values, 1).eqNullSafe(_END_SENTINEL)


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, binding `expr` to a lambda variable so it is evaluated only once."""
    return F.transform(F.array(expr), func)[0]


def _unwrap_if_sentinel(pair: Column) -> Column:
    return F.when(F.get(pair, 1)["_end"] == _END_SENTINEL, F.get(pair, 0))


def parse_fields(text: Column, fields: str) -> Column:
    """Parse top-level `fields` (DDL) into a struct; null unless `text` is one JSON object.

    Spark silently sets a requested field to null if it is malformed, so check with
    `is_valid_json` when a field is null.
    """
    schema = f"array<struct<{fields}, _end string>>"
    return _evaluate_once(
        from_json(_wrap_with_sentinel(text, _SENTINEL_OBJECT), schema),
        _unwrap_if_sentinel,
    )


def parse_object(text: Column, fields: str) -> Column:
    """Parse nested `fields` (DDL) into a struct; null unless `text` is exactly one JSON object.

    A field that does not match the schema becomes null without affecting the other fields.
    Schema-based parsing skips unrequested fields, but can lose its position after a mismatch.
    Only documents with a parse error are therefore reparsed in full as a variant.
    """
    pair = _wrap_with_sentinel(text, _SENTINEL_OBJECT)
    schema = f"array<struct<{fields}, _end string>>"
    schema_parsed = from_json(
        F.concat(F.lit('{"pair":'), pair, F.lit("}")),
        f"pair {schema}, fault string",
        columnNameOfCorruptRecord="fault",
    )
    variant_parsed = F.try_variant_get(F.try_parse_json(pair), "$", schema)
    parsed = _evaluate_once(
        schema_parsed,
        lambda record: F.when(record["fault"].isNull(), record["pair"]).otherwise(
            variant_parsed
        ),
    )
    return _evaluate_once(parsed, _unwrap_if_sentinel)


def escape_values(text: Column) -> Column:
    """Escape JSON values that extraction as a string would alter; undo with `unescape_values`.

    Spark returns string contents and serialized objects in the same form, and converts fractional
    numbers to doubles. Strings that look like objects are therefore prefixed, and numbers that do
    not fit in a double are encoded as prefixed strings.
    """
    escaped_numbers = F.regexp_replace(
        text, rf"\G({_UP_TO_HIGH_PRECISION_NUMBER})({_NUMBER})", f'$1"{_NUMBER_MARK}$2"'
    )
    escaped = F.when(
        text.rlike(rf"[:,\[]\s*+{_HIGH_PRECISION_NUMBER}"), escaped_numbers
    ).otherwise(text)
    return F.regexp_replace(escaped, _QUOTE_BEFORE_BRACE, f'"{_TEXT_MARK}')


def unescape_values(text: Column) -> Column:
    return F.replace(
        F.regexp_replace(text, f'"{_NUMBER_MARK}([^"]*)"', "$1"), F.lit(_TEXT_MARK)
    )


def unescape_string(value: Column) -> Column:
    """Like `unescape_values`, but for a single value extracted from escaped JSON."""
    return F.replace(F.replace(value, F.lit(_TEXT_MARK)), F.lit(_NUMBER_MARK))


def without_private_keys(text: Column) -> Column:
    """Remove top-level keys that start with an underscore from a serialized JSON object.

    Only strings are re-serialized via a variant, to restore quoting: variants would write 7.0 as 7.
    """

    def serialize_member(entry: Column, variant: Column) -> Column:
        is_string = F.schema_of_variant(variant) == "STRING"
        value = F.coalesce(
            F.when(is_string, F.to_json(variant)), entry["value"], F.lit("null")
        )
        key = F.to_json(entry["key"].cast("variant"))
        return F.when(~entry["key"].startswith("_"), F.concat(key, F.lit(":"), value))

    members = F.zip_with(
        F.map_entries(from_json(text, "map<string,string>")),
        F.map_values(from_json(text, "map<string,variant>")),
        serialize_member,
    )
    filtered_json = F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))
    return F.when(text.contains('"_'), filtered_json).otherwise(text)
