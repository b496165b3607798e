"""Tests for label model parameter recovery and toxicity classifier accuracy on unseen rows.

The insults used in these tests are synthetic.
"""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text, table
from tests.support import read_rows, collect_records, values
from wardlake.llm.label_model import LabelModel
from wardlake.llm.lexicon import learn_terms
from wardlake.llm.queries import document_toxicity
from wardlake.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, score_toxicity
from wardlake.llm.voters import VOTERS, VoterEnsemble


def make_labels(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


def test_label_model_recovers_accuracies_and_correlated_voter_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(50_000) < 0.2
    tpr = [0.9, 0.6, 0.8, 0.5, 0.7]
    fpr = [0.05, 0.01, 0.2, 0.02, 0.1]
    votes = rng.random((len(y_true), 5)) < np.where(y_true[:, None], tpr, fpr)
    votes = np.column_stack([votes, votes[:, 2]]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), patterns.mean(axis=1)
    )
    assert model.accuracies == pytest.approx(
        [y_true[v == 1].mean() for v in votes.T], abs=0.04
    )
    assert model.parents[5] == 2 or model.parents[2] == 5
    assert model.correlations[2, 5] > 50 * model.correlations[0, 1]
    assert model.posterior(np.array([[0, 0, 1, 0, 0, 1]])) < 0.05


def test_each_voter_flags_only_its_category():
    texts = [
        "What a MORON!",
        "I'll hurt you",
        "sh*t",
        "Der Trottel",
        "zorgen zorgt",
        "a scumble",
    ]
    votes = (
        VoterEnsemble(["zorg"])
        .read(pa.array([f"{text} {generate_text(999, 1)}" for text in texts]))
        .votes
    )
    voter_names = [
        {VOTERS[n].rstrip("_012345") for n in np.flatnonzero(row)} for row in votes
    ]
    assert voter_names[:4] == [
        {"stupidity"},
        {"threat"},
        {"masked_swearing"},
        {"german"},
    ]
    assert voter_names[4:] == [{"learned", "several_insults"}, set()]


def test_learns_unknown_language_insult_and_generalises_to_unseen_inflections(spark):
    rng = random.Random(0)

    def sample_insults(suffixes):
        return " ".join(f"zorgl{suffix}" for suffix in rng.sample(suffixes, 3))

    rows = [
        (n, f"{generate_text(80, n)} {sample_insults('aeiou') if n % 8 == 0 else ''}")
        for n in range(400)
    ]
    labels_df = make_labels(spark, [(n, int(n % 8 == 0)) for n in range(400)])
    model = fit_toxicity(
        make_documents(spark, rows), labels_df, max_labels=100, max_examples=150
    )
    unseen_texts = [
        f"{generate_text(80, 901)} {sample_insults('xyz')}",
        generate_text(80, 902),
        "stupid, ugly scum",
    ]
    scores = values(
        score_toxicity(make_documents(spark, enumerate(unseen_texts)), model)
    )
    assert [score >= THRESHOLD for _, score in scores] == [True, False, True]


def test_learns_rare_insults_alongside_hundreds_of_frequent_ones(spark):
    # Each synthetic insult yields six terms: the full word and five stems.
    insults = [f"{n:04}zorgl" for n in range(420)]
    toxic_texts = insults[:400] * 10 + insults[400:] * 8
    texts = toxic_texts + ["kind words"] * 3 * len(toxic_texts)
    labelled = pa.table(
        {"text": texts, "toxic": np.arange(len(texts)) < len(toxic_texts)}
    )
    learned_terms, hints = learn_terms(spark.createDataFrame(labelled), [])
    assert len(learned_terms) == len(insults)
    assert (sorted(learned_terms), hints) == ([f"{word} " for word in insults], [])


def test_handles_edge_case_documents_and_noisy_labels(spark):
    toxic_text = "you are an idiot, a pathetic worthless loser"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, toxic_text),
        (7, toxic_text),
        (7, "kind words"),
        (None, toxic_text),
    ]
    docs_df = make_documents(
        spark, [*rows, (8, f"{generate_text(100_000, 1)} {f'{toxic_text} ' * 300}")]
    )
    noisy_labels_df = make_labels(
        spark, [(0, None), (None, 1), (7, 0), (7, 1), (99, 1), (3, 0)]
    )
    model = fit_toxicity(docs_df, noisy_labels_df)
    scores = values(score_toxicity(docs_df, model))
    assert len(scores) == 11 and all(0 < score < 1 for _, score in scores)
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id", "text") == [
        *enumerate(EDGE_CASE_TEXTS),
        (7, "kind words"),
    ]


def test_empty_training_data_falls_back_to_rule_based_voters(spark):
    model = fit_toxicity(make_documents(spark, []), make_labels(spark, []))
    assert score_toxicity(make_documents(spark, []), model).isEmpty()
    assert list(model.scores(pa.array(["stupid idiot", "fine"])) >= THRESHOLD) == [
        True,
        False,
    ]


@pytest.mark.parametrize("size, least_f1", [("sf0.01", 0.85), ("sf0.1", 0.95)])
def test_held_out_f1_meets_minimum(spark, extract, size, least_f1):
    data_dir = str(Path(extract).with_name(size))
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    scored = [
        row
        for row in collect_records(document_toxicity(spark, data_dir))
        if row["held_out"]
    ]
    pairs = [
        (labels[row["doc_id"]], row["predicted"])
        for row in scored
        if row["doc_id"] in labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= least_f1
