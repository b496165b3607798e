"""Score documents with a log-bilinear language model trained on the corpus itself.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The most
frequent tokens each get a dedicated symbol. All others share a symbol by suffix hash and split its
probability in proportion to their counts, so every token in the corpus has its own probability.
Only the counts of frequent tokens are broadcast to the tasks; the rest are joined from a table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.batches import (
    BATCH_BYTES,
    Batches,
    to_list_array,
    map_batches,
    map_slices,
    lengths_to_offsets,
    slice_batches,
    get_string_buffers,
)
from wardlake.llm.documents import doc_id, text_or_empty
from wardlake.llm.log_bilinear import Architecture, LogBilinear, Trainer
from wardlake.llm.words import Words, mix64, split_on_whitespace
from wardlake.operators.projection import alias_columns
from wardlake.sources.scratch import materialize

PSEUDO_COUNT = 0.1
DEDICATED_SYMBOLS = 3136
SUFFIX_SYMBOLS = 2048
MAX_BROADCAST_TOKENS = 100_000
# Relative sizes of the training stages, smallest first. Each document is used in exactly one.
STAGE_SHARES = (1, 3, 12)

# Appended after lowercasing, so it cannot collide with a real word.
_END_TOKEN = "END"
_SUFFIX_BYTES = 3
_MAX_BROADCAST_TOKEN_LENGTH = 64
_MIN_DEDICATED_SYMBOL_FREQUENCY = 10
_LOOKUP_BYTES = 2 << 20


@dataclass(frozen=True)
class Vocabulary:
    """The broadcast tokens in descending order of count, with their counts and symbols.

    `masses` holds the total smoothed count per symbol. Suffix symbols come last, and each
    reserves one pseudo-count for out-of-vocabulary tokens.
    """

    tokens: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for non-broadcast tokens."""
        indices = pc.index_in(tokens, self.tokens).fill_null(-1).to_numpy()
        symbols = np.append(self.symbols, 0)[indices]
        counts = np.append(self.counts, 0)[indices]
        missing = np.flatnonzero(indices < 0)
        symbols[missing] = (
            len(self.masses) - SUFFIX_SYMBOLS + _hash_suffixes(tokens.take(missing))
        )
        return symbols, counts


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `counts` has `distinct` rows of (token, ending, count) summing to `total`."""

    counts: DataFrame
    total: int
    distinct: int
    vocabulary: Vocabulary
    network: LogBilinear


def fit_language_model(
    docs: DataFrame,
    arch: Architecture = Architecture(),
    shipped_tokens: int = MAX_BROADCAST_TOKENS,
) -> LanguageModel:
    """Count and train on every token of every row. With empty input, all tokens are unknown.

    Within a stage each task trains its own replica, and the replicas are averaged, weighted by
    token count (McDonald et al., 2010). The network therefore depends slightly on partitioning.
    """
    texts = docs.select(text_or_empty())
    counts = materialize(_count_tokens(texts))
    total, distinct = counts.agg(F.zeroifnull(F.sum("count")), F.count("*")).first()
    vocabulary = _build_vocabulary(counts, shipped_tokens)

    trainer = Trainer(LogBilinear(vocabulary.masses, arch), seed=0)
    bucket = F.pmod(F.xxhash64("text"), F.lit(sum(STAGE_SHARES)))
    bounds = lengths_to_offsets(STAGE_SHARES)
    for stage in range(len(STAGE_SHARES)):
        in_stage = bucket.between(int(bounds[stage]), int(bounds[stage + 1]) - 1)
        trainer = _train_stage(texts.filter(in_stage), vocabulary, trainer, stage)
    return LanguageModel(counts, total, distinct, vocabulary, trainer.model)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known, base_score and score for each input row.

    Both scores are log10 probabilities of the whole text: `base_score` under the smoothed unigram
    counts, `score` under the full model. A null or empty text contains only the end token.
    Duplicate rows and null ids are preserved, and empty input returns no rows.
    """
    vocabulary = model.vocabulary
    network = model.network

    def score_batch(batch: pa.RecordBatch) -> list:
        tokens = _tokenize(batch["text"])
        symbols, counts = vocabulary.look_up(tokens.values)
        log_probs = network.log_probabilities(symbols, tokens.offsets) / math.log(10)
        per_count = log_probs - np.log10(vocabulary.masses)[symbols]
        log_counts = np.where(counts > 0, np.log10(counts + PSEUDO_COUNT), 0)
        return [
            batch["doc_id"],
            tokens.counts,
            *(
                np.add.reduceat(values, tokens.offsets[:-1])
                for values in (per_count, log_counts)
            ),
            to_list_array(
                lengths_to_offsets(counts == 0)[tokens.offsets],
                tokens.values.filter(counts == 0),
            ),
        ]

    schema = "doc_id long, n_tokens long, per_count double, log_counts double, rare array<string>"
    scored = map_slices(
        docs.select(doc_id(), text_or_empty()), score_batch, schema, _LOOKUP_BYTES
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))

    rare_tokens = scored.select("row", F.explode("rare").alias("token"))
    rare_counts = rare_tokens.join(model.counts, "token", "left")
    rare_sums = rare_counts.groupBy("row").agg(
        F.count_if(F.isnull("count")).alias("unknown"),
        F.sum(F.log10(F.zeroifnull("count") + PSEUDO_COUNT)).alias("rare_log_counts"),
    )
    log_counts = F.col("log_counts") + F.zeroifnull("rare_log_counts")
    log_total = math.log10(model.total + PSEUDO_COUNT * (model.distinct + 1))
    return scored.join(rare_sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        *alias_columns(
            n_known=F.col("n_tokens") - F.zeroifnull("unknown"),
            base_score=log_counts - F.col("n_tokens") * log_total,
            score=log_counts + F.col("per_count"),
        ),
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_on_whitespace(
        pc.binary_join_element_wise(pc.ascii_lower(texts), _END_TOKEN, " ")
    )


def _hash_suffixes(tokens: pa.Array) -> np.ndarray:
    """Hash each token's trailing bytes, which indicate its language and punctuation."""
    offsets, data = get_string_buffers(tokens)
    hashes = np.zeros(len(tokens), np.uint64)
    for from_end in range(1, _SUFFIX_BYTES + 1):
        hashes = mix64(hashes + data[np.maximum(offsets[1:] - from_end, offsets[:-1])])
    return (hashes % SUFFIX_SYMBOLS).astype(np.int32)


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> list:
        tokens, counts = pc.value_counts(_tokenize(batch["text"]).values).flatten()
        return [tokens, _hash_suffixes(tokens), counts]

    partials = map_slices(
        texts, count_batch, "token string, ending int, count long", BATCH_BYTES
    )
    return partials.groupBy("token").agg(
        *alias_columns(ending=F.max("ending"), count=F.sum("count"))
    )


def _build_vocabulary(counts: DataFrame, limit: int) -> Vocabulary:
    """Select short tokens to broadcast, using the lowest count cutoff that fits within `limit`."""
    short_tokens = counts.filter(F.octet_length("token") <= _MAX_BROADCAST_TOKEN_LENGTH)
    histogram = short_tokens.groupBy("count").agg(F.count("*").alias("tokens"))
    histogram = histogram.orderBy(F.desc("count")).limit(limit + 1).toArrow()
    exceeds_limit = np.cumsum(histogram["tokens"].to_numpy()) > limit
    cutoff = int(histogram["count"].to_numpy()[exceeds_limit].max(initial=0))
    top_tokens = short_tokens.filter(F.col("count") > cutoff).toArrow()
    top_tokens = top_tokens.sort_by([("count", "descending"), ("token", "ascending")])
    suffixes = top_tokens["ending"].to_numpy()
    frequencies = top_tokens["count"].to_numpy()

    suffix_stats = counts.groupBy("ending").agg(F.sum("count"), F.count("*")).toArrow()
    suffix_ids, occurrences, n_distinct = (
        column.to_numpy() for column in suffix_stats.columns
    )
    n_dedicated = min(
        DEDICATED_SYMBOLS,
        np.count_nonzero(frequencies >= _MIN_DEDICATED_SYMBOL_FREQUENCY),
    )
    dedicated_masses = frequencies[:n_dedicated] + PSEUDO_COUNT
    suffix_masses = (
        np.bincount(suffix_ids, occurrences + PSEUDO_COUNT * n_distinct, SUFFIX_SYMBOLS)
        - np.bincount(suffixes[:n_dedicated], dedicated_masses, SUFFIX_SYMBOLS)
        + PSEUDO_COUNT
    )
    return Vocabulary(
        top_tokens["token"].combine_chunks(),
        frequencies,
        np.concatenate([np.arange(n_dedicated), n_dedicated + suffixes[n_dedicated:]]),
        np.concatenate([dedicated_masses, suffix_masses]),
    )


def _train_stage(
    texts: DataFrame, vocabulary: Vocabulary, initial: Trainer, stage: int
) -> Trainer:
    arch = initial.model.shape
    columns = ["tokens", "experience", *(f"value_{n}" for n in range(arch.dimensions))]

    def restore_trainer(
        parameters: np.ndarray, accumulator: np.ndarray, partition_id: int = 0
    ) -> Trainer:
        return Trainer(
            LogBilinear(vocabulary.masses, arch, parameters),
            (stage, partition_id),
            accumulator,
        )

    def train_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        n_tokens = 0
        trainer = restore_trainer(
            initial.model.parameters, initial.experience, partition_id
        )
        for batch in slice_batches(batches, _LOOKUP_BYTES):
            tokens = _tokenize(batch["text"])
            trainer.learn(vocabulary.look_up(tokens.values)[0], tokens.offsets)
            n_tokens += len(tokens.values)
        if n_tokens:
            n_rows = len(trainer.experience)
            state = np.vstack(
                [np.ones(n_rows), trainer.experience, trainer.model.parameters.T]
            )
            yield pa.record_batch(
                [np.arange(n_rows), *(n_tokens * state)], ["row", *columns]
            )

    schema = ", ".join(["row long", *(f"{column} double" for column in columns)])
    sums = (
        map_batches(texts, train_partition, schema)
        .groupBy("row")
        .sum(*columns)
        .toArrow()
        .sort_by("row")
    )
    if not len(sums):
        return initial
    _, total_tokens, accumulator, *values = (
        column.to_numpy() for column in sums.columns
    )
    return restore_trainer(
        (np.array(values) / total_tokens).T, accumulator / total_tokens
    )
