"""Detect benchmark contamination using size-partitioned MinHash containment search.

A short benchmark item has near-zero Jaccard similarity with a long document that contains it.
Following Zhu et al., "LSH Ensemble" (2016), sets are therefore partitioned by size, and within a
partition the containment threshold gives a lower bound on the MinHash collision probability.
Items are partitioned by shingle count, and each partition splits documents into windows of about
its item size. Candidates are then verified against the actual words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.batches import map_slices, concat_ranges
from wardlake.llm.documents import (
    DOC_KEY_TYPE,
    doc_key,
    filter_documents,
    text_or_empty,
)
from wardlake.llm.words import (
    extract_normalised_words,
    hash_shingles,
    build_shingle_set,
    generate_hash_multipliers,
)
from wardlake.operators.projection import alias_columns
from wardlake.sources.scratch import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
FALSE_NEGATIVE_RATE = 1e-6
BLOCK_BYTES = 16 << 20

# Index overhead per item, excluding its text.
_ITEM_OVERHEAD_BYTES = 1024
_MIN_WINDOW_SIZE = 8
_FILTER_SLOTS_PER_MINHASH = 64


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (doc, item_id, containment) for document-item pairs that meet `min_containment`.

    Containment is the fraction of an item's shingles found in the document. `items` has item_id
    and text. Case and punctuation are ignored. There are no false positives, and a match at the
    threshold is missed with probability at most `FALSE_NEGATIVE_RATE`, regardless of document
    length. Items are indexed in blocks of about `block_bytes`. Each block requires one scan of
    the documents, which are never shuffled.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    items = items.select(F.col("item_id").cast("long"), text_or_empty()).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    texts = docs.select(doc_key(), text_or_empty())

    def search_block(block_id: int) -> DataFrame:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        index = _ItemIndex(block_items.toArrow(), shingle_words, min_containment)
        schema = f"doc {DOC_KEY_TYPE}, item_id long, containment double"
        return materialize(map_slices(texts, index.matches, schema))

    return reduce(DataFrame.union, map(search_block, range(num_blocks)))


def detect_contamination(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return doc_id, contaminated, the matching item_ids and the maximum containment for each row.

    Documents that are null, empty or contain no words are uncontaminated, and such items never
    match. An item shorter than one shingle only matches a document with exactly the same words.
    Duplicate document rows each get a result, while items are deduplicated. If `items` is empty,
    no document is contaminated.
    """
    matches_by_doc = (
        find_benchmark_matches(docs, items, **options)
        .groupBy("doc")
        .agg(
            *alias_columns(
                item_ids=F.sort_array(F.collect_set("item_id")),
                best=F.max("containment"),
            )
        )
    )
    result_cols = alias_columns(
        contaminated=F.isnotnull("best"),
        item_ids=F.coalesce("item_ids", F.array()),
        containment=F.zeroifnull("best"),
    )
    return (
        docs.select(doc_key())
        .join(matches_by_doc, "doc", "left")
        .select("doc.doc_id", *result_cols)
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop the rows that `detect_contamination` would flag, preserving all columns."""
    matches = find_benchmark_matches(docs, items, **options)
    return filter_documents(docs, matches.select("doc", F.lit(False).alias("kept")))


class _ItemIndex:
    """Index of one block of items, partitioned by shingle count into power-of-two ranges."""

    def __init__(self, items: pa.Table, shingle_words: int, min_containment: float):
        self.shingle_words = shingle_words
        self.min_containment = min_containment
        self.ids = items["item_id"].to_pylist()
        self.words = extract_normalised_words(items["text"].combine_chunks())
        hashes, offsets = hash_shingles(self.words, shingle_words)
        sets_by_size: dict[int, dict[int, np.ndarray]] = {}
        for item in np.flatnonzero(np.diff(offsets)):
            shingles = np.unique(hashes[offsets[item] : offsets[item + 1]])
            sets_by_size.setdefault((len(shingles) - 1).bit_length(), {})[
                item
            ] = shingles
        self.partitions = [
            _SizePartition(shingle_sets, min_containment)
            for shingle_sets in sets_by_size.values()
        ]

    def matches(self, batch: pa.RecordBatch) -> list:
        words = extract_normalised_words(batch["text"])
        hashes, offsets = hash_shingles(words, self.shingle_words)
        candidates: dict[int, list[int]] = {}
        for partition in self.partitions:
            for row, items in partition.candidates(hashes, offsets):
                candidates.setdefault(row, []).extend(items)

        rows, item_ids, containments = [], [], []
        for row, items in candidates.items():
            doc_shingles = build_shingle_set(words.of(row), self.shingle_words)
            for item in items:
                item_shingles = build_shingle_set(
                    self.words.of(item), self.shingle_words
                )
                if (
                    containment := len(item_shingles & doc_shingles)
                    / len(item_shingles)
                ) >= self.min_containment:
                    rows.append(row)
                    item_ids.append(self.ids[item])
                    containments.append(containment)
        return [batch["doc"].take(pa.array(rows, pa.int64())), item_ids, containments]


class _SizePartition:
    """Inverted index from MinHash value to item, for items of similar size."""

    def __init__(self, shingle_sets: dict[int, np.ndarray], min_containment: float):
        sizes = [len(shingles) for shingles in shingle_sets.values()]
        self.window = max(_MIN_WINDOW_SIZE, *sizes)
        self.fewest_shared = math.floor(min_containment * min(sizes))
        # Each shared shingle has the minimum hash in both the item and its window with probability
        # at least 1 / (size + window), regardless of its position in the document.
        collision_prob = min_containment * min(sizes) / (min(sizes) + self.window)
        self.multipliers = generate_hash_multipliers(
            math.ceil(math.log(FALSE_NEGATIVE_RATE, 1 - collision_prob))
        )

        minhashes = np.concatenate(
            [np.outer(s, self.multipliers).min(axis=0) for s in shingle_sets.values()]
        )
        order = np.argsort(minhashes)
        self.minima = minhashes[order]
        self.items = np.repeat(np.int32(list(shingle_sets)), len(self.multipliers))[
            order
        ]
        self.mask = (
            1 << (len(minhashes) * _FILTER_SLOTS_PER_MINHASH).bit_length() - 1
        ) - 1
        self.occupied = np.zeros(self.mask + 1, bool)
        self.occupied[self._slots(minhashes)] = True

    def _slots(self, minhashes: np.ndarray) -> np.ndarray:
        return minhashes.view(np.int64) & self.mask

    def _windows(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash matrix with one column per window, and each window's document row index.

        A document's last window is padded with its last shingle. Documents with too few shingles
        to match get no windows, which avoids padding short documents to a long item's size.
        """
        lengths = np.diff(offsets)
        window_counts = np.where(
            lengths >= self.fewest_shared, -(-lengths // self.window), 0
        )
        rows = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = (
            offsets[rows]
            + concat_ranges(np.zeros_like(window_counts), window_counts) * self.window
        )
        indices = np.minimum(
            starts + np.arange(self.window)[:, None], offsets[rows + 1] - 1
        )
        return hashes[indices], rows

    def candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, list]]:
        """Yield (row, items) for items that share a MinHash value with any window of that row."""
        windows, rows = self._windows(hashes, offsets)
        permuted = np.empty_like(windows)
        signatures = np.array(
            [
                np.multiply(windows, a, out=permuted).min(axis=0)
                for a in self.multipliers
            ]
        )
        hash_indices, window_indices = np.nonzero(
            self.occupied[self._slots(signatures)]
        )
        minhashes = signatures[hash_indices, window_indices]
        positions = np.searchsorted(self.minima, minhashes)
        is_hit = self.minima.take(positions, mode="clip") == minhashes

        hits = np.unique(
            rows[window_indices[is_hit]] * len(self.minima) + positions[is_hit]
        )
        rows, positions = np.divmod(hits, len(self.minima))
        rows, row_offsets = np.unique(rows, return_index=True)
        for row, starts in zip(rows.tolist(), np.split(positions, row_offsets[1:])):
            stops = np.searchsorted(self.minima, self.minima[starts], "right")
            yield row, np.unique(
                self.items[concat_ranges(starts, stops - starts)]
            ).tolist()
