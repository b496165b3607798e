"""Toxicity scoring with weak supervision.

A small labelled set extends the hand-written lexicons. The voters (labelling functions) are then
applied to the whole corpus, a generative label model converts their votes into probabilistic labels,
and a logistic regression is fitted to those. Scores depend only on the text, which is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.batches import to_list_array, map_slices, lengths_to_offsets
from wardlake.llm.documents import (
    DOC_KEY_TYPE,
    doc_id,
    doc_key,
    filter_documents,
    text_or_empty,
)
from wardlake.llm.label_model import LabelModel
from wardlake.llm.lexicon import learn_terms
from wardlake.llm.voters import SUMMARY_FEATURE_COUNT, VOTERS, VoterEnsemble
from wardlake.sources.scratch import materialize

THRESHOLD = 0.3
MAX_LABELS = 20_000
MAX_EXAMPLES = 100_000

# The prior treats a text as non-toxic by default, and each summary feature raises its score.
_PRIOR_INTERCEPT = -4.0
_PRIOR_SUMMARY_WEIGHT = 0.6
_PRIOR_STRENGTH = 1.0
_FIT_ITERATIONS = 400

# Cap the total weight of unlabelled documents relative to labelled ones. Otherwise they would
# dominate the fit and the label model could drift from the labels (Nigam et al., 2000).
_UNLABELLED_SHARE = 0.25
_MIN_UNLABELLED_WEIGHT = 500


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier with its voters and label model. The last weight is the intercept."""

    panel: VoterEnsemble
    label_model: LabelModel
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        voter_output = self.panel.read(texts)
        contributions = self.weights[voter_output.features] * voter_output.values
        return _sigmoid(
            np.bincount(voter_output.rows, contributions, len(texts)) + self.weights[-1]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a toxicity model. `labels` (doc_id, toxic) may cover some or none of the documents.

    Two hash-based samples bound the data collected to the driver: `max_labels` labelled documents
    for learning terms, and `max_examples` weakly labelled documents for fitting the classifier.
    The label model uses vote counts from all documents. Null labels and labels without a matching
    document are ignored; conflicting labels resolve to toxic.
    """
    texts = docs.select(doc_id(), text_or_empty())
    gold_labels = labels.groupBy(doc_id()).agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    gold_labels = gold_labels.dropna().join(texts, "doc_id", "left_semi")
    gold_labels = materialize(
        _sample_by_hash(materialize(gold_labels), F.xxhash64("doc_id"), max_labels)
    )
    texts = texts.join(F.broadcast(gold_labels), "doc_id", "left")

    labelled = (
        texts.dropna().groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )
    ensemble = VoterEnsemble(*learn_terms(labelled, VoterEnsemble().terms))
    voter_outputs = materialize(_apply_voters(texts, ensemble))
    label_model = _fit_label_model(voter_outputs)

    examples = _sample_by_hash(voter_outputs, F.col("draw"), max_examples).toArrow()
    observed_labels = examples["toxic"].cast(pa.float64()).to_numpy()
    inferred_labels = label_model.posterior(_unpack_votes(examples["votes"]))
    targets = np.where(np.isnan(observed_labels), inferred_labels, observed_labels)
    return ToxicityModel(
        ensemble, label_model, _fit_weights(examples, targets, ensemble.feature_count)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id and a toxicity score from 0 to 1 for the full text of each row.

    Null and empty texts are scored as having no features. Rows are scored independently, so
    duplicate rows and null ids are preserved, and empty input returns no rows.
    """
    return _score_documents(docs, model).select("doc.doc_id", "score")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    toxic_docs = _score_documents(docs, model).filter(F.col("score") >= threshold)
    return filter_documents(docs, toxic_docs.select("doc", F.lit(False).alias("kept")))


def _score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    return map_slices(
        docs.select(doc_key(), text_or_empty()),
        lambda batch: [batch["doc"], model.scores(batch["text"])],
        f"doc {DOC_KEY_TYPE}, score double",
    )


def _sample_by_hash(df: DataFrame, hash_col: Column, size: int) -> DataFrame:
    """Sample the `size` rows with the lowest hashes, prefiltering to sort only about twice as many."""
    fraction = 2 * size / max(1, df.count())
    return (
        df.filter(hash_col.cast("double") <= 2.0**64 * (fraction - 0.5))
        .orderBy(hash_col)
        .limit(size)
    )


def _apply_voters(texts: DataFrame, ensemble: VoterEnsemble) -> DataFrame:
    def extract_votes_and_features(batch: pa.RecordBatch) -> list:
        voter_output = ensemble.read(batch["text"])
        offsets = lengths_to_offsets(
            np.bincount(voter_output.rows, minlength=len(batch))
        )
        return [
            batch["draw"],
            batch["toxic"],
            voter_output.votes @ (1 << np.arange(len(VOTERS))),
            to_list_array(offsets, voter_output.features),
            to_list_array(offsets, voter_output.values),
        ]

    schema = "draw long, toxic boolean, votes long, features array<long>, amounts array<double>"
    return map_slices(
        texts.withColumn("draw", F.xxhash64("doc_id", "text")),
        extract_votes_and_features,
        schema,
    )


def _unpack_votes(bitmasks: pa.ChunkedArray) -> np.ndarray:
    return bitmasks.to_numpy()[:, None] >> np.arange(len(VOTERS)) & 1


def _fit_label_model(voter_outputs: DataFrame) -> LabelModel:
    """Fit the label model on vote pattern counts.

    The number of patterns collected is bounded by the number of voters, regardless of corpus size.
    """
    pattern_counts = voter_outputs.groupBy(
        "votes", F.col("toxic").cast("double").alias("label")
    ).count()
    table = pattern_counts.toArrow().sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    votes = _unpack_votes(table["votes"])
    labels = table["label"].to_numpy()
    counts = table["count"].to_numpy().astype(float)
    is_unlabelled = np.isnan(labels)
    weight_cap = max(
        _MIN_UNLABELLED_WEIGHT, _UNLABELLED_SHARE * counts[~is_unlabelled].sum()
    )
    counts[is_unlabelled] *= weight_cap / max(weight_cap, counts[is_unlabelled].sum())
    return LabelModel.fit(
        votes, counts, labels, guesses=np.minimum(1, votes.sum(axis=1) / 3)
    )


def _fit_weights(
    examples: pa.Table, targets: np.ndarray, feature_count: int
) -> np.ndarray:
    """Minimise the expected logistic loss using Nesterov accelerated gradient descent.

    The weights are L2-regularised towards the prior.
    """
    num_examples = len(examples)
    feature_lists = examples["features"].combine_chunks()
    rows = np.concatenate(
        [feature_lists.value_parent_indices().to_numpy(), np.arange(num_examples)]
    )
    features = np.concatenate(
        [feature_lists.flatten().to_numpy(), np.full(num_examples, feature_count)]
    )
    values = np.concatenate(
        [examples["amounts"].combine_chunks().flatten(), np.ones(num_examples)]
    )
    prior = np.zeros(feature_count + 1)
    prior[:SUMMARY_FEATURE_COUNT], prior[-1] = _PRIOR_SUMMARY_WEIGHT, _PRIOR_INTERCEPT

    def sum_by_feature(row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(features, values * row_weights[rows], len(prior))

    # A diagonal bound on the Hessian gives a safe step size without a line search.
    curvature = (
        sum_by_feature(np.bincount(rows, values, num_examples)) / 4 + _PRIOR_STRENGTH
    )
    weights = lookahead = prior
    for step in range(_FIT_ITERATIONS):
        errors = (
            _sigmoid(np.bincount(rows, lookahead[features] * values, num_examples))
            - targets
        )
        new_weights = (
            lookahead
            - (sum_by_feature(errors) + _PRIOR_STRENGTH * (lookahead - prior))
            / curvature
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
