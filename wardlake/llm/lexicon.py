"""Extract terms and learn a toxicity lexicon from labelled documents.

A term is either a whole word, written with a trailing space, or a stem, which matches every word
with that prefix. Stems let a few examples cover all the inflections of an insult.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.batches import map_slices
from wardlake.llm.words import extract_normalised_words
from wardlake.sources.scratch import materialize

STEM_LENGTHS = range(4, 9)

_MAX_WORD_LENGTH = 64
# A document supports a term once per distinct word form, up to a cap. Any word can occur in a
# long document by chance, so support is scaled down beyond a typical length.
_MAX_SUPPORT = 4.0
_TYPICAL_WORDS = 300
_MIN_PRECISION = 0.6
_MIN_CANDIDATE_GAIN = 4.0
_MIN_LEXICON_GAIN = 9.0
_COUNTING_BYTES = 4 << 20


@dataclass(frozen=True)
class WordCounts:
    """Sparse word counts: `spellings[words[k]]` occurs `uses[k]` times in text `rows[k]`."""

    spellings: pa.Array
    rows: np.ndarray
    words: np.ndarray
    uses: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordCounts:
        words = extract_normalised_words(texts)
        encoded = words.values.dictionary_encode()
        pair_counts = count_pairs(words.rows(), encoded.indices.to_numpy())
        return cls(encoded.dictionary, *pair_counts, words.counts)

    def terms(self) -> Iterator[pa.Array]:
        """Yield whole-word terms, then stems of each length; null if a word is too long or short."""
        lengths = pc.utf8_length(self.spellings)
        whole_words = pc.binary_join_element_wise(self.spellings, "", " ")
        yield pc.if_else(pc.less_equal(lengths, _MAX_WORD_LENGTH), whole_words, None)
        for length in STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(self.spellings, 0, length)
            yield pc.if_else(pc.greater_equal(lengths, length), stems, None)

    def matches(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry index `k` and the index into `terms` for every word-term match."""
        per_spelling = [
            pc.index_in(forms, terms).fill_null(-1).to_numpy() for forms in self.terms()
        ]
        matched = np.flatnonzero((np.max(per_spelling, axis=0) >= 0)[self.words])
        term_ids = np.array(per_spelling)[:, self.words[matched]]
        form_idx, match_idx = np.nonzero(term_ids >= 0)
        return matched[match_idx], term_ids[form_idx, match_idx]

    def support(
        self, entries: np.ndarray, term_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Aggregate matches into (row, term, support), with support length-scaled and capped."""
        rows, term_ids, form_counts = count_pairs(self.rows[entries], term_ids)
        length_penalty = np.minimum(1, _TYPICAL_WORDS / self.lengths[rows])
        return rows, term_ids, np.minimum(form_counts * length_penalty, _MAX_SUPPORT)


def count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct pairs from two arrays of small integers, with their counts."""
    pairs, counts = np.unique(first.astype(np.int64) << 32 | second, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def learn_terms(
    labelled: DataFrame, seed_terms: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Learn additions to `seed_terms`, and weaker hints, from a bounded (text, toxic) sample.

    Hints are terms that are frequent in toxic documents and rare in others. Lexicon terms are
    selected from them greedily, by how well they cover the toxic documents not yet covered.
    This excludes benign words that merely co-occur with an insult.
    """
    labelled = materialize(labelled.withColumn("row", F.monotonically_increasing_id()))
    n_docs, n_toxic = labelled.agg(F.count("*"), F.count_if("toxic")).first()
    if n_toxic in (0, n_docs):
        return [], []
    prior = n_toxic / n_docs
    terms = list(dict.fromkeys([*seed_terms, *_find_candidate_terms(labelled, prior)]))
    selected = _select_covering_terms(
        _build_support_table(labelled, terms), len(seed_terms), len(terms), prior
    )
    learned = [terms[term_id] for term_id in selected]
    # Exclude prefixes of lexicon terms: "path" gets its evidence from "pathetic", for example.
    prefixes = {
        term[:end] for term in (*seed_terms, *learned) for end in range(len(term) + 1)
    }
    return learned, [term for term in terms if term not in prefixes]


def _log_likelihood_gain(toxic, clean, prior: float, log_fn):
    """Return the log-likelihood ratio of a term's smoothed toxic rate against the prior."""
    toxic_rate = (toxic + prior) / (toxic + clean + 1)
    return toxic * log_fn(toxic_rate / prior) + clean * log_fn(
        (1 - toxic_rate) / (1 - prior)
    )


def _find_candidate_terms(labelled: DataFrame, prior: float) -> list[str]:
    """Return the sample's terms that meet the precision and gain thresholds, highest gain first."""

    def sum_support(batch: pa.RecordBatch) -> list:
        counts = WordCounts.of(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        parts = []
        for encoded in map(pc.dictionary_encode, counts.terms()):
            indices = encoded.indices.fill_null(-1).to_numpy()[counts.words]
            entries = np.flatnonzero(indices >= 0)
            rows, term_ids, support = counts.support(entries, indices[entries])
            weights = (
                support * is_toxic[rows],
                support * ~is_toxic[rows],
                is_toxic[rows],
            )
            sums = [np.bincount(term_ids, w, len(encoded.dictionary)) for w in weights]
            parts.append(
                [
                    encoded.dictionary,
                    *(pa.array(column, pa.float64()) for column in sums),
                ]
            )
        return [pa.concat_arrays(column) for column in zip(*parts)]

    schema = "term string, toxic double, clean double, documents double"
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean", "documents")]
    stats = (
        map_slices(labelled, sum_support, schema, _COUNTING_BYTES)
        .groupBy("term")
        .agg(*sums)
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    gain = F.round(_log_likelihood_gain(toxic, clean, prior, F.log), 6)
    candidates = stats.filter(
        (F.col("documents") > 1)
        & (toxic >= _MIN_PRECISION * (toxic + clean))
        & (gain >= _MIN_CANDIDATE_GAIN)
    )
    ranked = candidates.orderBy(gain.desc(), F.length("term").desc(), "term")
    return [row.term for row in ranked.select("term").collect()]


def _build_support_table(labelled: DataFrame, terms: Sequence[str]) -> pa.Table:
    """Collect term support, with at most one row per sampled document and candidate term."""
    candidates = pa.array(terms, pa.string())

    def compute_support(batch: pa.RecordBatch) -> list:
        counts = WordCounts.of(batch["text"])
        rows, term_ids, support = counts.support(*counts.matches(candidates))
        return [batch["row"].take(rows), batch["toxic"].take(rows), term_ids, support]

    schema = "row long, toxic boolean, term long, support double"
    return map_slices(labelled, compute_support, schema).toArrow()


def _select_covering_terms(
    table: pa.Table, n_seeds: int, n_terms: int, prior: float
) -> list[int]:
    """Select term ids by greedy set cover, treating the first `n_seeds` as already selected."""
    row_ids, is_toxic, term_ids, support = (
        column.to_numpy() for column in table.columns
    )
    documents, rows = np.unique(row_ids, return_inverse=True)
    uncovered = np.ones(len(documents))
    just_added, selected = term_ids < n_seeds, []
    while True:
        covered = np.bincount(
            rows[just_added], (support * is_toxic)[just_added], len(documents)
        )
        uncovered = np.maximum(0, uncovered - covered)
        residual_support = support * is_toxic * uncovered[rows]
        toxic = np.bincount(term_ids, residual_support, n_terms)
        clean = np.bincount(term_ids, support * ~is_toxic, n_terms)
        gains = _log_likelihood_gain(toxic, clean, prior, np.log).round(6)
        gains[toxic < _MIN_PRECISION * (toxic + clean)] = gains[selected] = -math.inf
        if gains.max(initial=0) < _MIN_LEXICON_GAIN:
            return selected
        selected.append(int(gains.argmax()))
        just_added = term_ids == selected[-1]
