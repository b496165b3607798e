"""Column tags and comments.

Both are stored as column metadata, which Spark persists in Parquet files and in the catalog, so
they are available whether a table is read by path or by name.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wardlake.governance.masking import PERSONAL_COLUMNS
from wardlake.operators.projection import alias_columns

log = logging.getLogger(__name__)

# Tags applied to PII columns. FADP is the Swiss Federal Act on Data Protection.
PERSONAL_TAGS = ("pii", "fadp_sensitive")

COMMENTS = {
    "patient": {
        "patient_id": "Id of the FHIR Patient resource; the clinical tables link to it",
        "birth_date": "As sent: normally yyyy-MM-dd, but may be partial or impossible",
        "gender": "Administrative gender, as sent",
        "family_name": "Surname of the official name. Personal: hashed when masked",
        "given_name": "First names of the official name. Personal: hashed when masked",
        "mrn": "Number of the hospital's record. Personal: hashed when masked",
        "city": "Town of the first address. Personal: dropped when masked",
        "postal_code": "Postcode of the first address. Personal: dropped when masked",
    },
}


def annotate(df: DataFrame, table: str) -> DataFrame:
    """Attach the silver table's tags and comments as column metadata. Warn about missing columns."""
    metadata = {
        name: {"comment": text} for name, text in COMMENTS.get(table, {}).items()
    }
    for name in PERSONAL_COLUMNS.get(table, {}):
        metadata.setdefault(name, {}).update(dict.fromkeys(PERSONAL_TAGS, "true"))
    if not metadata:
        return df
    for name in metadata.keys() - df.columns:
        log.warning("cannot tag %s.%s: the table has no such column", table, name)
    return df.select(
        *(
            (
                F.col(name).alias(name, metadata=metadata[name])
                if name in metadata
                else name
            )
            for name in df.columns
        )
    )


def get_personal_columns(schema: StructType) -> list[str]:
    """Return the names of the columns tagged as PII."""
    return [field.name for field in schema if field.metadata.get("pii") == "true"]


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its tags, comment and non-null count."""

    def describe_field(field: StructField) -> Column:
        comment = field.metadata.get("comment") or None
        return F.struct(
            *alias_columns(
                column_name=F.lit(field.name),
                **{
                    tag: F.lit(field.metadata.get(tag) == "true")
                    for tag in PERSONAL_TAGS
                },
                has_comment=F.lit(comment is not None),
                column_comment=F.lit(comment).cast("string"),
                filled_rows=F.count(field.name),
            )
        )

    return df.agg(F.array(*map(describe_field, df.schema)).alias("lines")).select(
        F.inline("lines")
    )
