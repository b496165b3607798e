"""SHAP explanations of patient risk scores, used as input to the explanation charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.model.features import FEATURES, unpivot_features, value_band
from wardlake.model.forest import Forest
from wardlake.model.scoring import SCORE_COLUMN, map_features, score, with_score
from wardlake.model.shapley import Explainer
from wardlake.operators.projection import alias_columns
from wardlake.sources.store import Store

TOP_FACTORS = 3
TOP_PATIENTS = 10


def _argsort_by_magnitude(values: Column) -> Column:
    """Return feature positions by descending absolute value, breaking ties by position."""
    sort_keys = F.transform(
        values,
        lambda value, position: F.struct(-F.abs(value), position.alias("position")),
    )
    return F.sort_array(sort_keys)["position"]


def _feature_name(position: Column) -> Column:
    return F.lit(list(FEATURES))[position]


def _top_factors() -> Column:
    top_positions = F.slice(
        _argsort_by_magnitude(F.col("contributions")), 1, TOP_FACTORS
    )
    return F.array_join(F.transform(top_positions, _feature_name), ", ").alias(
        "top_risk_factors"
    )


def _repartition_evenly(feature_matrix: DataFrame) -> DataFrame:
    """Balance partitions regardless of file layout, since SHAP costs far more than the shuffle."""
    spark = feature_matrix.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return feature_matrix.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), "patient_id"
    )


def _with_contributions(feature_matrix: DataFrame, explainer: Explainer) -> DataFrame:
    """Replace the feature columns with the array columns `values` and `contributions`."""
    array_outputs = {
        "values": lambda inputs: inputs,
        "contributions": explainer.contributions,
    }
    return map_features(feature_matrix, per_feature=array_outputs)


def _feature_at(position: Column) -> list[Column]:
    return alias_columns(
        feature_name=_feature_name(position),
        feature_value=F.col("values")[position],
        contribution=F.col("contributions")[position],
    )


def compute_risk_factors(feature_matrix: DataFrame, forest: Forest) -> DataFrame:
    """Return each patient's score and top three features by absolute contribution."""
    array_outputs = {"contributions": Explainer(forest).contributions}
    explained = map_features(
        _repartition_evenly(feature_matrix), {"margin": forest.margins}, array_outputs
    )
    return with_score(explained).select("patient_id", SCORE_COLUMN, _top_factors())


def publish_risk_factors(
    store: Store, feature_matrix: DataFrame, forest: Forest
) -> DataFrame:
    return store.table("gold", "patient_risk_factors").overwrite(
        compute_risk_factors(feature_matrix, forest)
    )


def contributions(feature_matrix: DataFrame, forest: Forest) -> DataFrame:
    """Return one row per patient and feature, with its value and contribution to the margin."""
    explainer = Explainer(forest)
    return (
        _with_contributions(_repartition_evenly(feature_matrix), explainer)
        .withColumn("position", F.explode(F.lit(list(range(len(FEATURES))))))
        .select(
            "patient_id",
            *_feature_at(F.col("position")),
            F.lit(explainer.base_value).alias("base_value"),
        )
    )


def summarise_contributions_by_value(
    feature_matrix: DataFrame, forest: Forest
) -> DataFrame:
    """Aggregate each feature's contributions by decile of its value.

    This summarises a beeswarm plot in at most ten rows per feature, regardless of cohort size.
    """
    value_bin = value_band(unpivot_features(feature_matrix, FEATURES))
    return (
        contributions(feature_matrix, forest)
        .withColumnsRenamed({"feature_name": "group", "feature_value": "value"})
        .groupBy(*alias_columns(feature_name=F.col("group"), value_band=value_bin))
        .agg(
            *alias_columns(
                patient_count=F.count("*"),
                lowest_value=F.min("value"),
                highest_value=F.max("value"),
                mean_contribution=F.avg("contribution"),
                lowest_contribution=F.min("contribution"),
                highest_contribution=F.max("contribution"),
            )
        )
    )


def compute_feature_importance(feature_matrix: DataFrame, forest: Forest) -> DataFrame:
    """Rank features by mean absolute contribution across all patients."""
    means = (
        F.coalesce(F.avg(F.abs(F.col("contributions")[position])), F.lit(0.0))
        for position in range(len(FEATURES))
    )
    array_outputs = {"contributions": Explainer(forest).contributions}
    return (
        map_features(
            _repartition_evenly(feature_matrix).select(*FEATURES),
            per_feature=array_outputs,
        )
        .agg(F.array(*means).alias("means"))
        .select(
            "means",
            F.posexplode(_argsort_by_magnitude(F.col("means"))).alias(
                "place", "position"
            ),
        )
        .select(
            *alias_columns(
                feature_name=_feature_name(F.col("position")),
                mean_abs_contribution=F.col("means")[F.col("position")],
                importance_rank=F.col("place") + 1,
            )
        )
    )


def _rank_top_risk_patients(
    feature_matrix: DataFrame, forest: Forest, top_n: int
) -> DataFrame:
    """Return the `top_n` patients by margin, with their rank and features."""
    sort_cols = [F.desc("margin"), F.asc("patient_id")]
    top_patients = (
        score(feature_matrix, forest, keep_features=True)
        .orderBy(*sort_cols)
        .limit(top_n)
    )
    return top_patients.withColumn(
        "risk_rank", F.row_number().over(Window.orderBy(*sort_cols))
    )


def explain_top_risk_patients(
    feature_matrix: DataFrame, forest: Forest, top_n: int = TOP_PATIENTS
) -> DataFrame:
    """Score all patients, then compute top risk factors for only the `top_n` at highest risk."""
    explained = _with_contributions(
        _rank_top_risk_patients(feature_matrix, forest, top_n), Explainer(forest)
    )
    return explained.select("risk_rank", "patient_id", SCORE_COLUMN, _top_factors())


def build_waterfall(feature_matrix: DataFrame, forest: Forest) -> DataFrame:
    """Build waterfall steps from the model's base value to the highest-risk patient's margin."""
    cumulative_window = Window.partitionBy("patient_id").orderBy("step_no")
    explainer = Explainer(forest)
    return (
        _with_contributions(
            _rank_top_risk_patients(feature_matrix, forest, 1), explainer
        )
        .select(
            "*",
            F.posexplode(_argsort_by_magnitude(F.col("contributions"))).alias(
                "place", "position"
            ),
        )
        .withColumn("step_no", F.col("place") + 1)
        .select("step_no", "patient_id", SCORE_COLUMN, *_feature_at(F.col("position")))
        .withColumn(
            "running_margin",
            F.sum("contribution").over(cumulative_window) + explainer.base_value,
        )
    )
