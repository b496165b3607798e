"""Score the patient feature matrix. Inference runs per partition and needs no shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from wardlake.model.features import FEATURES, LABEL
from wardlake.model.forest import Forest
from wardlake.operators.projection import alias_columns
from wardlake.sources.store import Store

SCORE_COLUMN = "readmission_risk_score"
DECISION_THRESHOLD = 0.5

BatchFunction = Callable[[np.ndarray], np.ndarray]


def map_features(
    features_df: DataFrame,
    per_patient: Mapping[str, BatchFunction] | None = None,
    per_feature: Mapping[str, BatchFunction] | None = None,
    keep_features: bool = False,
) -> DataFrame:
    """Add columns computed from Arrow batches of features to a batch or streaming DataFrame.

    Each `per_patient` function produces a double column; each `per_feature` one, an array<double>.
    """
    per_patient, per_feature = per_patient or {}, per_feature or {}
    passthrough_fields = [
        field
        for field in features_df.schema
        if keep_features or field.name not in FEATURES
    ]
    computed_fields = [StructField(name, DoubleType()) for name in per_patient]
    computed_fields += [
        StructField(name, ArrayType(DoubleType())) for name in per_feature
    ]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = np.array(
                [batch[name].to_numpy() for name in FEATURES], dtype=np.float64
            )
            offsets = np.arange(0, inputs.size + 1, len(FEATURES), dtype=np.int32)
            columns = {field.name: batch[field.name] for field in passthrough_fields}
            for name, batch_fn in per_patient.items():
                columns[name] = batch_fn(inputs)
            for name, batch_fn in per_feature.items():
                columns[name] = pa.ListArray.from_arrays(
                    offsets, batch_fn(inputs).T.ravel()
                )
            yield pa.record_batch(columns)

    return features_df.mapInArrow(
        process_batches, StructType(passthrough_fields + computed_fields)
    )


def margin_to_probability(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def with_score(margins_df: DataFrame) -> DataFrame:
    return margins_df.withColumn(SCORE_COLUMN, margin_to_probability(F.col("margin")))


def score(
    features_df: DataFrame, forest: Forest, keep_features: bool = False
) -> DataFrame:
    """Add each patient's `margin` (log-odds) and risk score."""
    return with_score(
        map_features(features_df, {"margin": forest.margins}, None, keep_features)
    )


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Replace the label with the 0/1 columns `predicted_readmitted` and `actual_readmitted`."""
    return scored_df.select(
        *scored_df.drop(LABEL).columns,
        *alias_columns(
            predicted_readmitted=(F.col(SCORE_COLUMN) >= DECISION_THRESHOLD).cast(
                "int"
            ),
            actual_readmitted=F.col(LABEL).cast("int"),
        ),
    )


def publish_scores(store: Store, predictions_df: DataFrame) -> DataFrame:
    return store.table("gold", "cohort_scores").overwrite(predictions_df)
