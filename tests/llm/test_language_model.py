"""Tests for language model token counts, probability normalisation and learning from context."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import assert_same_rows, read_rows, collect_records, values
from wardlake.llm.language_model import fit_language_model, score_documents
from wardlake.llm.log_bilinear import Architecture, LogBilinear, Trainer
from wardlake.llm.queries import language_model_scores


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def reference_scores(rows, train_rows):
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        base_score = math.fsum(
            math.log10((count + 0.1) / total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(
            count > 0 for count in token_counts
        ), base_score


@pytest.fixture
def network():
    architecture = Architecture(dimensions=4, context=3, noise_samples=2)
    model = LogBilinear(np.arange(1.0, 12.0), architecture)
    model.parameters[:] = np.random.default_rng(1).normal(
        0, 0.7, model.parameters.shape
    )
    return model


def test_next_symbol_probabilities_sum_to_one(network):
    texts = np.array([[3, 7, next_symbol] for next_symbol in range(11)])
    probs = np.exp(network.log_probabilities(texts.ravel(), np.arange(12) * 3)).reshape(
        11, 3
    )
    assert probs[:, 2].sum() == pytest.approx(1, abs=1e-5)
    assert np.ptp(probs[:, :2], axis=0) == pytest.approx([0, 0], abs=1e-6)


@pytest.mark.filterwarnings("error")
def test_large_weights_give_finite_probabilities_and_gradients(network):
    network.parameters *= 12
    texts = np.array([[3, 7, next_symbol] for next_symbol in range(11)])
    symbols = texts.ravel()
    offsets = np.arange(12) * 3
    log_probs = network.log_probabilities(symbols, offsets).reshape(11, 3)
    assert np.isfinite(log_probs).all() and np.exp(
        log_probs[:, 2]
    ).sum() == pytest.approx(1, abs=1e-4)
    runs = network.runs(symbols, offsets)
    assert np.isfinite(network.gradient(runs, np.array([[2, 7]] * runs.shape[1]))).all()


def test_contrastive_gradient_matches_finite_differences(network):
    text, noise = [3, 7, 7, 10, 0], [2, 7]

    def objective(parameters):
        contexts, outputs, classes, position_weights = np.split(
            parameters, [12, 23, 26]
        )
        padded, total = [11, 11, 11, *text], 0.0
        for i, symbol in enumerate(text):
            predicted = (contexts[padded[i : i + 3]] * position_weights).sum(axis=0)
            for vectors, size in ((outputs, 1), (classes, 4)):
                logits = vectors[
                    np.array([symbol, *noise]) // size
                ] @ predicted - math.log(2)
                total -= np.logaddexp(0, logits * [-1, 1, 1]).sum()
        return total

    gradient = network.gradient(
        network.runs(np.array(text), np.array([0, 5])), np.array([noise])
    )
    weights = network.parameters.astype(float)
    steps = 1e-6 * np.eye(weights.size).reshape(-1, *weights.shape)
    numerical_gradient = [
        (objective(weights + step) - objective(weights)) / 1e-6 for step in steps
    ]
    assert gradient.ravel() == pytest.approx(numerical_gradient, abs=1e-3)


def test_training_learns_cyclic_sequence():
    symbols = np.arange(60_000) % 9
    offsets = np.array([0, 60_000])
    trainer = Trainer(LogBilinear(np.ones(9), Architecture()), seed=0)
    assert np.exp(trainer.model.log_probabilities(symbols, offsets)) == pytest.approx(
        1 / 9
    )
    trainer.learn(symbols, offsets)
    assert np.exp(trainer.model.log_probabilities(symbols, offsets)).mean() > 0.9


@pytest.mark.parametrize("shipped_tokens", [100_000, 3, 0])
def test_counts_are_exact_on_edge_cases_for_any_broadcast_size(spark, shipped_tokens):
    train_rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "The the END end É é",
                "x" * 500,
                generate_text(200_000, 1),
            ]
        )
    )
    rows = [
        *train_rows,
        (None, "unseen the"),
        (None, "unseen the"),
        (7, "x" * 500 + " y"),
    ]
    model = fit_language_model(
        make_documents(spark, train_rows), shipped_tokens=shipped_tokens
    )
    scored = score_documents(make_documents(spark, rows), model)
    assert_same_rows(values(scored.drop("score")), reference_scores(rows, train_rows))
    assert all(-math.inf < score < 0 for (score,) in values(scored, "score"))


def test_handles_empty_tables(spark):
    model = fit_language_model(make_documents(spark, []))
    assert score_documents(make_documents(spark, []), model).isEmpty()
    scored = score_documents(make_documents(spark, [(1, "a b")]), model)
    assert_same_rows(values(scored.drop("score")), [(1, 3, 0, 0.0)])


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, extract):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(extract, "documents")]
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 10]
    scored = language_model_scores(spark, extract)
    baseline_scores = values(scored, "doc_id", "n_tokens", "n_known", "base_score")
    assert_same_rows(baseline_scores, reference_scores(rows, train_rows))

    held_out = [row for row in collect_records(scored) if row["held_out"]]
    assert len(held_out) == len(rows) - len(train_rows)
    assert held_out[0]["train_tokens"] == sum(
        len(tokens(text)) for _, text in train_rows
    )
    gain = sum(row["score"] - row["base_score"] for row in held_out)
    assert gain / sum(row["n_tokens"] for row in held_out) > 0.25
