"""Patient identity resolution and demographic re-identification risk (k-anonymity)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.operators.components import connected_components
from wardlake.operators.hot_keys import with_group_value
from wardlake.operators.projection import alias_columns

# Demographic columns that remain in gold after masking.
QUASI_IDENTIFIERS = ("birth_date", "gender", "country", "race", "ethnicity")

# Records that match on all columns of any one rule are treated as the same person.
MATCH_RULES = (("mrn",), ("family_name", "given_name", "birth_date"))


def compute_anonymity_group_sizes(patients: DataFrame) -> DataFrame:
    """Return the size distribution of patient groups with identical quasi-identifiers.

    n patients yield fewer than sqrt(2n) distinct group sizes, so the unpartitioned window is small.
    """
    cumulative_window = Window.orderBy("group_size")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("patient_count").over(cumulative_window) / F.sum(
        "patient_count"
    ).over(total_window)
    return (
        patients.groupBy(*QUASI_IDENTIFIERS)
        .agg(*alias_columns(group_size=F.count("*")))
        .groupBy("group_size")
        .agg(
            *alias_columns(group_count=F.count("*"), patient_count=F.sum("group_size"))
        )
        .withColumn("cumulative_share", share)
    )


def _match_key(columns: tuple[str, ...]) -> Column:
    """Build a key from the trimmed, lowercased values, or null (never matches) if any is blank."""
    values = F.array(*(F.nullif(F.lower(F.trim(name)), F.lit("")) for name in columns))
    return F.when(F.forall(values, lambda value: value.isNotNull()), F.to_json(values))


def cluster_identities(patients: DataFrame) -> DataFrame:
    """Assign each record to a cluster of records that match directly or transitively.

    Each record is linked only to the smallest id with the same match key, so a default MRN shared
    by millions of records produces just one edge per record.
    """
    match_keys = patients.select(
        "patient_id", F.explode(F.array(*map(_match_key, MATCH_RULES))).alias("key")
    ).dropna()
    edges = with_group_value(
        match_keys, "key", "patient_id", "first", F.min, F.col("patient_id")
    )
    components = connected_components(edges.select("patient_id", "first"))
    members = components.union(components.select("root", "root").distinct()).toDF(
        "patient_id", "cluster_id"
    )
    members_with_size = with_group_value(
        members, "cluster_id", "patient_id", "cluster_size", F.sum, F.lit(1)
    )
    return patients.join(members_with_size, "patient_id", "left").select(
        "patient_id",
        *alias_columns(
            cluster_id=F.coalesce("cluster_id", "patient_id"),
            cluster_size=F.coalesce("cluster_size", F.lit(1)),
        ),
    )
