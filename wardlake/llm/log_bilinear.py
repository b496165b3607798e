"""A log-bilinear language model (Mnih and Hinton, 2007) with noise-contrastive estimation (NCE).

The predicted vector is a position-weighted sum of the context embeddings, and a symbol's score is
the dot product of its output embedding with that vector. Training discriminates each target from a
few noise samples drawn by frequency (Mnih and Teh, 2012), avoiding a sum over the vocabulary.
Scoring normalises exactly with a two-level softmax: over equal-sized classes, then within a class.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from wardlake.llm.batches import lengths_to_offsets, concat_ranges

# A run is a sequence of consecutive symbols that share noise samples. Minibatches start small,
# which a small corpus needs, and then grow to keep training on a large corpus cheap.
_RUN_LENGTH = 64
_FEWEST_RUNS, _MOST_RUNS = 8, 96
_RUNS_PER_SCORING_BATCH = 2048
_SCORING_ROWS = 512
# For logits up to this magnitude, the exponentials and their sums fit in float32.
_SAFE_EXPONENT = 55
# Scatter-add has a per-element cost, so pack two floats into each element.
_PAIR_DTYPE = np.complex64


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters. `dimensions` must be even."""

    dimensions: int = 16
    context: int = 6
    noise_samples: int = 12
    learning_rate: float = 0.25


class LogBilinear:
    """Log-bilinear model with all parameters in one matrix, for easy serialisation and averaging.

    `frequencies` are the symbols' smoothed counts. Their logarithms are fixed biases, so the
    untrained model is the unigram model.
    """

    def __init__(
        self,
        frequencies: np.ndarray,
        arch: Architecture,
        parameters: np.ndarray | None = None,
    ):
        self.shape, self.symbols = arch, len(frequencies)
        self.class_size = math.isqrt(self.symbols - 1) + 1
        self.noise = frequencies / frequencies.sum()
        self.class_noise = np.bincount(
            np.arange(self.symbols) // self.class_size, self.noise
        )
        # Rows: context (including the start symbol), output and class embeddings; position weights.
        sizes = [self.symbols + 1, self.symbols, len(self.class_noise), arch.context]
        _, self._outputs, self._classes, self._distances, n_rows = lengths_to_offsets(
            sizes
        )
        if parameters is None:
            parameters = np.zeros((n_rows, arch.dimensions))
            context_embeddings = parameters[: self._outputs]
            context_embeddings[:] = np.random.default_rng(0).normal(
                0, 0.2, context_embeddings.shape
            )
            parameters[self._distances :] = arch.context**-0.5
        self.parameters = parameters.astype(np.float32, order="C")
        self._cells = np.arange(parameters.size // 2).reshape(
            n_rows, arch.dimensions // 2
        )

    def runs(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Left-pad each text with start symbols and pack the texts into fixed-length runs.

        Each column holds one run, preceded by the context of its first symbol.
        """
        lengths = np.diff(offsets)
        context = self.shape.context
        n_runs = -(-(offsets[-1] + context * len(lengths)) // _RUN_LENGTH)
        stream = np.full(context + n_runs * _RUN_LENGTH, self.symbols)
        stream[
            concat_ranges(lengths_to_offsets(lengths + context)[:-1] + context, lengths)
        ] = symbols
        return stream[
            np.arange(context + _RUN_LENGTH)[:, None] + _RUN_LENGTH * np.arange(n_runs)
        ]

    def _predict(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return predicted vectors by (position, run), context embeddings and position weights.

        The last two concatenate all runs along each row, since NumPy is slow on short rows.
        """
        embeddings = self.parameters.take(runs, axis=0).reshape(len(runs), -1)
        weights = np.tile(self.parameters[self._distances :], runs.shape[1])
        predicted = embeddings[:_RUN_LENGTH] * weights[0]
        for offset in range(1, self.shape.context):
            predicted += embeddings[offset : offset + _RUN_LENGTH] * weights[offset]
        return predicted.reshape(_RUN_LENGTH, runs.shape[1], -1), embeddings, weights

    def log_probabilities(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each symbol's natural log probability given the preceding symbols in its text."""
        blocks = _split_into_blocks(
            self.runs(symbols, offsets), _RUNS_PER_SCORING_BATCH
        )
        return np.concatenate([self._score(block) for block in blocks])

    def _score(self, runs: np.ndarray) -> np.ndarray:
        parts = [
            self._predict(block)[0].swapaxes(0, 1)
            for block in _split_into_blocks(runs, _MOST_RUNS)
        ]
        symbols = runs[self.shape.context :].T.ravel()
        is_text = symbols < self.symbols
        predicted = (
            np.concatenate(parts).reshape(len(symbols), -1).compress(is_text, axis=0)
        )
        classes, members = np.divmod(symbols[is_text], self.class_size)
        class_embeddings = self.parameters[self._classes : self._distances]
        log_probs = _log_softmax_at(
            predicted, class_embeddings, self.class_noise, classes
        )

        order = np.argsort(classes.astype(np.uint16), kind="stable")
        class_offsets = lengths_to_offsets(np.bincount(classes))
        embeddings = self.parameters[self._outputs : self._classes]
        for class_id in np.flatnonzero(np.diff(class_offsets)):
            rows = order[class_offsets[class_id] : class_offsets[class_id + 1]]
            class_slice = slice(
                class_id * self.class_size, (class_id + 1) * self.class_size
            )
            log_probs[rows] += _log_softmax_at(
                predicted.take(rows, axis=0),
                embeddings[class_slice],
                self.noise[class_slice],
                members[rows],
            )
        return log_probs

    def gradient(self, runs: np.ndarray, noise_samples: np.ndarray) -> np.ndarray:
        """Return the gradient of the NCE objective. `noise_samples` has one row per run."""
        context = self.shape.context
        dimensions = self.shape.dimensions
        gradient = np.zeros_like(self.parameters)

        def scatter_add(rows: np.ndarray, values: np.ndarray) -> None:
            indices = self._cells.take(rows, axis=0).ravel()
            np.add.at(
                gradient.ravel().view(_PAIR_DTYPE),
                indices,
                values.ravel().view(_PAIR_DTYPE),
            )

        predicted, embeddings, weights = self._predict(runs)
        # Start symbols are not targets: mask them by zeroing their predictions and gradients.
        is_start = np.nonzero(runs[context:] == self.symbols)
        targets = np.minimum(runs[context:], self.symbols - 1)
        predicted[is_start] = 0
        pred_by_run = predicted.swapaxes(0, 1)
        pred_grad = np.zeros_like(predicted)
        noise_rows = []
        for first_row, size in ((self._outputs, 1), (self._classes, self.class_size)):
            target_rows = first_row + targets // size
            target_emb = self.parameters.take(target_rows, axis=0)
            errors = 1 - self._chance_true(
                np.einsum("prd,prd->pr", predicted, target_emb)
            )
            errors = errors.repeat(dimensions).reshape(target_emb.shape)
            scatter_add(target_rows, errors * predicted)
            pred_grad += np.multiply(errors, target_emb, out=target_emb)
            noise_rows.append(first_row + noise_samples // size)

        noise_emb = self.parameters.take(noise_rows := np.hstack(noise_rows), axis=0)
        noise_errors = self._chance_true(pred_by_run @ noise_emb.swapaxes(1, 2))
        scatter_add(noise_rows, -(noise_errors.swapaxes(1, 2) @ pred_by_run))
        pred_grad -= np.matmul(
            noise_errors, noise_emb, out=target_emb.swapaxes(0, 1)
        ).swapaxes(0, 1)
        pred_grad[is_start] = 0

        pred_grad = pred_grad.reshape(_RUN_LENGTH, -1)
        context_grad = np.zeros_like(embeddings)
        for offset, weight in enumerate(weights):
            window = slice(offset, offset + _RUN_LENGTH)
            context_grad[window] += pred_grad * weight
            weight_grad = np.einsum("pc,pc->c", pred_grad, embeddings[window])
            gradient[self._distances + offset] = weight_grad.reshape(
                -1, dimensions
            ).sum(axis=0)
        scatter_add(runs, context_grad)
        return gradient

    def _chance_true(self, scores: np.ndarray) -> np.ndarray:
        """Convert scores to P(not noise) in place. The fixed bias and noise probability cancel."""
        # Overflow is safe to ignore: it correctly yields a probability of 0.
        with np.errstate(over="ignore"):
            np.exp(np.negative(scores, out=scores), out=scores)
        prior_odds = np.float32(1 / self.shape.noise_samples)
        scores += prior_odds
        return np.divide(prior_odds, scores, out=scores)


class Trainer:
    """Trains a model in place with AdaGrad, using one learning rate per parameter row."""

    def __init__(
        self,
        model: LogBilinear,
        seed: int | tuple,
        accumulator: np.ndarray | None = None,
    ):
        self.model = model
        self._random = np.random.default_rng(seed)
        self._steps = 0
        self._cumulative_noise = np.cumsum(model.noise)[:-1]
        initial = np.ones(len(model.parameters)) if accumulator is None else accumulator
        # AdaGrad accumulator: each row's running sum of squared gradients.
        self.experience = initial.astype(np.float32)

    def learn(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        """Train for one pass over the texts, visiting their runs in random order."""
        model, arch = self.model, self.model.shape
        runs = model.runs(symbols, offsets)
        remaining = self._random.permutation(runs.shape[1])
        while len(remaining):
            batch_size = min(_MOST_RUNS, _FEWEST_RUNS + self._steps // 4)
            batch_indices = remaining[:batch_size]
            remaining = remaining[batch_size:]
            draws = self._random.random((len(batch_indices), arch.noise_samples))
            noise_samples = np.searchsorted(self._cumulative_noise, draws)
            gradient = model.gradient(runs.take(batch_indices, axis=1), noise_samples)
            self.experience += (
                np.einsum("rd,rd->r", gradient, gradient) / arch.dimensions
            )
            gradient *= (arch.learning_rate / np.sqrt(self.experience))[:, None]
            model.parameters += gradient
            self._steps += 1


def _split_into_blocks(runs: np.ndarray, max_runs: int) -> list[np.ndarray]:
    return np.array_split(runs, math.ceil(runs.shape[1] / max_runs), axis=1)


def _log_softmax_at(
    predicted: np.ndarray,
    embeddings: np.ndarray,
    priors: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return the prior-weighted log-softmax over `embeddings` at each prediction's target."""
    embeddings_t = np.ascontiguousarray(embeddings.T)
    weights = priors.astype(np.float32)
    target_logits, normalisers = np.empty((2, len(targets)), np.float32)
    row_starts = np.arange(_SCORING_ROWS) * len(embeddings)
    for start in range(0, len(targets), _SCORING_ROWS):
        rows = slice(start, start + _SCORING_ROWS)
        logits = predicted[rows] @ embeddings_t
        if max(logits.max(), -logits.min()) > _SAFE_EXPONENT:
            logits -= logits.max(axis=1, keepdims=True)
        target_logits[rows] = logits.take(row_starts[: len(logits)] + targets[rows])
        # NumPy vectorises `exp` on more processors than `exp2`.
        np.matmul(np.exp(logits, out=logits), weights, out=normalisers[rows])
    return np.log(priors)[targets] + target_logits - np.log(normalisers)
