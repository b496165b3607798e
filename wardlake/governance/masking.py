"""PII masking rules, masked copies of the silver tables, and leak detection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.projection import alias_columns, row_count, union_with_label
from wardlake.sources.extract import Source
from wardlake.sources.store import Store


class MaskingAction(Enum):
    HASH = "hash"
    DROP = "drop"


MaskingRules = Mapping[str, Mapping[str, MaskingAction]]

# PII columns of each silver table. Shared by masking, tagging and the quality gates.
PERSONAL_COLUMNS: MaskingRules = {
    "patient": {
        "family_name": MaskingAction.HASH,
        "given_name": MaskingAction.HASH,
        "mrn": MaskingAction.HASH,
        "city": MaskingAction.DROP,
        "postal_code": MaskingAction.DROP,
    },
    "medication": {"prescriber_id": MaskingAction.HASH},
}

# Values up to this length, such as initials, can match unrelated text by chance.
SHORT_VALUE_LENGTH = 2


def mask(
    df: DataFrame, table: str, rules: MaskingRules = PERSONAL_COLUMNS, salt: str = ""
) -> DataFrame:
    """Hash or drop the table's PII columns.

    Hashing uses SHA-256, so equal values can still be grouped and joined; nulls are preserved.
    Rules for missing columns are ignored, and a table without rules is returned unchanged. Without
    a secret `salt`, anyone who can guess a name can confirm it from its hash.
    """
    actions = rules.get(table, {})
    hashed_columns = {
        name: F.sha2(F.concat(F.lit(salt), F.col(name).cast("string")), 256)
        for name in df.columns
        if actions.get(name) is MaskingAction.HASH
    }
    dropped_columns = [
        name for name, action in actions.items() if action is MaskingAction.DROP
    ]
    return df.withColumns(hashed_columns).drop(*dropped_columns)


def publish_masked(
    store: Store, source: Source, entity: str, salt: str = ""
) -> DataFrame:
    """Overwrite `silver.<entity>_masked`, leaving the source table unchanged."""
    masked = mask(source.silver(entity, as_stored=True), entity, salt=salt)
    return store.table("silver", f"{entity}_masked").overwrite(masked)


def find_leaks(
    df: DataFrame, table: str, rules: MaskingRules = PERSONAL_COLUMNS
) -> DataFrame:
    """Count the rows where an unmasked string column contains a PII value from the same row.

    Matching is case-insensitive, and the value must be delimited by non-alphanumeric characters.
    File names are the most common leak, since senders name bundles after the patient. All matches
    are counted; `short_value_rows` reports how many of them involve short values.
    """
    pii_columns = [name for name in df.columns if name in rules[table]]
    unmasked_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in pii_columns
    ]
    pii_value = F.col("personal.words")
    length = F.length(F.trim(pii_value))
    is_short = length <= SHORT_VALUE_LENGTH
    leaking_columns = F.filter(
        "released", lambda column: column["words"].contains(pii_value)
    )["name"]
    return (
        df.select(
            *alias_columns(
                personal=_normalize_words(pii_columns),
                released=_normalize_words(unmasked_columns),
            )
        )
        .withColumn("personal", F.explode("personal"))
        .filter(length > 0)
        .withColumn("released_column", F.explode(leaking_columns))
        .groupBy(F.col("personal.name").alias("personal_column"), "released_column")
        .agg(
            *alias_columns(
                leaking_rows=F.count("*"), short_value_rows=F.count_if(is_short)
            )
        )
        .withColumn("leaking_share", F.col("leaking_rows") / row_count(df))
    )


def find_all_leaks(source: Source) -> DataFrame:
    """Run `find_leaks` on every silver table that has a masked copy."""
    leaks_by_table = {
        table: find_leaks(source.silver(table), table) for table in PERSONAL_COLUMNS
    }
    return union_with_label(leaks_by_table, "table_name")


def _normalize_words(columns: Sequence[str]) -> Column:
    """Build an array of structs with each column's `name` and lowercased, space-padded `words`."""

    def normalize_column(name: str) -> Column:
        padded = F.concat(F.lit(" "), F.lower(name), F.lit(" "))
        words = F.regexp_replace(padded, r"[^\p{L}\p{M}\p{N}]+", " ")
        return F.struct(*alias_columns(name=F.lit(name), words=words))

    return F.array(*map(normalize_column, columns))
