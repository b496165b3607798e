"""Silver data profiling: load counts and referential integrity of patient and encounter ids."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.clinical import is_active_prescription, is_chronic_prescription
from wardlake.functions.values import is_blank
from wardlake.operators.projection import alias_columns, union_with_label


def count_by_value(df: DataFrame, column: str) -> DataFrame:
    """Count rows per value of `column`, sorted by descending count."""
    return df.groupBy(column).count().orderBy(F.desc("count"), column)


def compute_load_counts(
    observations_df: DataFrame,
    procedures_df: DataFrame,
    medications_df: DataFrame,
    as_of: date,
) -> DataFrame:
    """Count observations by category, procedures by status, and all/active/chronic prescriptions."""
    medication_counts_df = medications_df.agg(
        *alias_columns(
            all=F.count("*"),
            active=F.count_if(is_active_prescription()),
            chronic=F.count_if(is_chronic_prescription(as_of)),
        )
    )
    measures = {
        "observation_category": observations_df.groupBy("category").count(),
        "procedure_status": procedures_df.groupBy("status").count(),
        "medication_flag": medication_counts_df.unpivot([], None, "flag", "count"),
    }
    return union_with_label(
        {name: df.toDF("measure_value", "row_count") for name, df in measures.items()},
        "measure",
    )


def find_orphan_records(
    patients_df: DataFrame, clinical_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Find patient ids referenced by the clinical tables but missing from the patient table.

    Rows are pre-aggregated by id and batch before the join, so a hot key joins once per batch.
    """
    references_df = union_with_label(
        {
            name: df.select("patient_id", "batch_id")
            for name, df in clinical_dfs.items()
        },
        "table_name",
    )
    return (
        references_df.groupBy("table_name", "patient_id", "batch_id")
        .count()
        .join(patients_df, "patient_id", "left_anti")
        .groupBy("table_name", "patient_id")
        .agg(
            *alias_columns(
                row_count=F.sum("count"),
                first_batch=F.min("batch_id"),
                last_batch=F.max("batch_id"),
            )
        )
    )


def count_encounter_links(
    encounters_df: DataFrame, clinical_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each table's rows by encounter link state: same patient, other patient, unknown or none.

    Rows are pre-aggregated by join key, and rows without an encounter id bypass the joins.
    """
    join_keys = ["encounter_id", "patient_id"]
    is_missing_id = is_blank("encounter_id")
    records_df = union_with_label(
        {name: df.select(join_keys) for name, df in clinical_dfs.items()}, "table"
    )
    link_counts_df = records_df.groupBy("table", *join_keys).count()
    encounter_keys_df = (
        encounters_df.filter(~is_missing_id).select(join_keys).distinct()
    )
    link_state = F.coalesce("own", "known", F.lit("unknown_encounter"))
    linked_df = (
        link_counts_df.filter(~is_missing_id)
        .join(encounter_keys_df.withColumn("own", F.lit("linked")), join_keys, "left")
        .join(
            encounter_keys_df.select(
                "encounter_id", F.lit("other_patient").alias("known")
            ).distinct(),
            "encounter_id",
            "left",
        )
        .select("table", link_state.alias("state"), "count")
    )
    return (
        linked_df.union(
            records_df.filter(is_missing_id).select("table", F.lit("no_link"), F.lit(1))
        )
        .groupBy("table", "state")
        .sum("count")
        .toDF("table_name", "link_state", "row_count")
    )
