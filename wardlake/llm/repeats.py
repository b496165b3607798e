"""Exact substring deduplication of a corpus using suffix arrays (Lee et al., 2022).

A whole corpus is too large to index in one task, so substrings are partitioned first. Each *window*
(a substring of the minimum length) is keyed by its *anchor*, or minimizer: the minimum hash of its
substrings of a fixed shorter length. Equal windows have equal anchors and adjacent windows usually
share one, so a text splits into overlapping *segments*, one per anchor. A segment with a unique
anchor cannot contain duplicates. The remaining segments are grouped by anchor and packed into
shards, and the Burrows-Wheeler transform of each shard identifies the repeated windows.

Identical segments are indexed once, weighted by their count. If an anchor has too many distinct
segments for one shard, they are split recursively using longer anchors, up to the window length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.batches import (
    map_row_stream,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
)
from wardlake.llm.bwt import compute_repeat_weights
from wardlake.llm.documents import broadcast_if_small, doc_key, text_or_empty
from wardlake.llm.words import chain_hashes, generate_hash_multipliers
from wardlake.operators.projection import alias_columns
from wardlake.sources.scratch import materialize

MIN_REPEAT_BYTES = 400
SHARD_BYTES = 512 << 10

_ANCHOR_BYTES = 80
_NARROWING = 8
_WINDOWS_PER_BATCH = 1 << 16


def remove_repeats(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove repeated substrings of at least `length` bytes from each document.

    Returns doc_id, n_bytes, the `removed` spans (start, stop) and the `kept` bytes for each row.

    Texts are processed as UTF-8 bytes. A byte is removed if it lies in a `length`-byte substring
    that also occurs at another position, in the same text or another. All occurrences are removed,
    so duplicate rows are emptied. Substrings never cross document boundaries. Null texts are treated
    as empty, texts shorter than `length` are unchanged, and empty input returns no rows. A span
    boundary may fall inside a multi-byte character.
    """
    texts = docs.select(
        doc_key().alias("piece"), text_or_empty().cast("binary").alias("data")
    )
    num_candidates = max(length - _ANCHOR_BYTES, length // 2) + 1
    runs = _find_repeated_windows(
        texts.withColumn("weight", F.lit(1)), length, num_candidates, shard_bytes
    )
    byte_span = F.struct(
        "start", (F.col("start") + F.col("windows") + length - 1).alias("stop")
    )
    spans = runs.groupBy("piece").agg(
        F.sort_array(F.collect_set(byte_span)).alias("spans")
    )
    spans = materialize(
        spans.select("piece", _merge_spans(F.col("spans")).alias("removed"))
    )
    entry_count = spans.agg(F.zeroifnull(F.sum(F.size("removed") + 1))).first()[0]

    with_spans = texts.join(broadcast_if_small(spans, entry_count), "piece", "left")
    with_spans = with_spans.select(
        "piece.doc_id", "data", F.nvl("removed", F.array()).alias("removed")
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: int, stop: int>>, kept binary"
    return map_slices(with_spans, _remove_spans, schema, column="data")


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and stops must be in ascending order."""
    first_spans = F.filter(
        spans, lambda s, i: (i == 0) | (s.start > F.get(spans, i - 1).stop)
    )
    last_spans = F.filter(
        spans, lambda s, i: F.nvl(F.get(spans, i + 1).start > s.stop, F.lit(True))
    )
    return F.zip_with(
        first_spans,
        last_spans,
        lambda a, b: F.struct(*alias_columns(start=a.start, stop=b.stop)),
    )


def _remove_spans(batch: pa.RecordBatch) -> list:
    cleaned_texts = []
    for data, spans in zip(batch["data"].to_pylist(), batch["removed"].to_pylist()):
        bounds = [0, *(bound for span in spans for bound in span.values()), len(data)]
        cleaned_texts.append(
            b"".join(data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))
        )
    return [
        batch["doc_id"],
        pc.binary_length(batch["data"]),
        batch["removed"],
        cleaned_texts,
    ]


def _find_repeated_windows(
    pieces: DataFrame, length: int, num_candidates: int, shard_bytes: int
) -> DataFrame:
    """Return runs (piece, start, windows) of repeated windows in `pieces` (piece, data, weight).

    Each window's anchor is selected from `num_candidates` substrings.
    """
    occurrences = materialize(_split_into_segments(pieces, length, num_candidates))
    anchor_counts = occurrences.groupBy("anchor").agg(
        F.sum(F.col("weight") * F.col("sightings")).alias("uses")
    )
    occurrences = materialize(
        occurrences.join(anchor_counts.filter(F.col("uses") > 1), "anchor", "left_semi")
    )

    distinct_segments = occurrences.groupBy("anchor", "segment").agg(
        *alias_columns(
            weight=F.sum("weight"), first=F.min(F.struct("piece", "start", "windows"))
        )
    )
    segments = materialize(_with_segment_bytes(distinct_segments, pieces, length))
    anchor_sizes = segments.groupBy("anchor").agg(F.sum("size").alias("size"))
    skewed_anchors = materialize(
        anchor_sizes.filter((F.col("size") > shard_bytes) & F.lit(num_candidates > 1))
    )
    skewed_count = skewed_anchors.count()
    skewed_anchors = broadcast_if_small(skewed_anchors.select("anchor"), skewed_count)

    runs = _search_segments(
        segments.join(skewed_anchors, "anchor", "left_anti"), length, shard_bytes
    )
    if skewed_count:
        skewed_pieces = segments.join(
            skewed_anchors, "anchor", "left_semi"
        ).withColumnRenamed("segment", "piece")
        next_num_candidates = max(1, num_candidates // _NARROWING)
        runs = runs.union(
            _find_repeated_windows(
                materialize(skewed_pieces), length, next_num_candidates, shard_bytes
            )
        )
    locations = occurrences.select("segment", "piece", F.col("start").alias("origin"))
    return locations.join(materialize(runs), "segment").select(
        "piece", (F.col("origin") + F.col("start")).alias("start"), "windows"
    )


def _split_into_segments(
    pieces: DataFrame, length: int, num_candidates: int
) -> DataFrame:
    """Return the location, anchor and digest of each segment, without its bytes."""
    byte_hashes = generate_hash_multipliers(256)

    def split_batch(batch: pa.RecordBatch) -> list:
        parts, digests = [np.empty((5, 0), np.int64)], []
        for row, data in enumerate(batch["data"].to_pylist()):
            for offset in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
                block = data[offset : offset + _WINDOWS_PER_BATCH + length - 1]
                hashes = byte_hashes.take(np.frombuffer(block, np.uint8))
                starts, window_counts, anchors, anchor_counts = find_anchor_runs(
                    hashes, length, num_candidates
                )
                row_indices = np.full(len(starts), row)
                parts.append(
                    [
                        row_indices,
                        starts + offset,
                        window_counts,
                        anchors,
                        anchor_counts,
                    ]
                )
                for start, stop in zip(
                    starts.tolist(), (starts + window_counts + length - 1).tolist()
                ):
                    digests.append(hashlib.sha256(block[start:stop]).digest()[:16])
        row_indices, *columns = np.concatenate(parts, axis=1)
        return [
            batch["piece"].take(row_indices),
            batch["weight"].take(row_indices),
            *columns,
            digests,
        ]

    schema = (
        f"piece {pieces.schema['piece'].dataType.simpleString()}, weight long, start int,"
        " windows int, anchor long, sightings int, segment binary"
    )
    return map_slices(
        pieces.select("piece", "data", "weight"), split_batch, schema, column="data"
    )


def find_anchor_runs(
    byte_hashes: np.ndarray, length: int, num_candidates: int
) -> tuple[np.ndarray, ...]:
    """Find runs of consecutive windows that share an anchor.

    Returns each run's start, window count, anchor and number of distinct anchor positions.
    """
    hashes = _reduce_sliding_windows(
        byte_hashes, length - num_candidates + 1, chain_hashes
    )
    position_mask = np.uint64((1 << (_WINDOWS_PER_BATCH + length).bit_length()) - 1)
    indexed_hashes = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _reduce_sliding_windows(indexed_hashes, num_candidates, np.minimum)
    change_points = _changes(minimizers)
    anchors = hashes[minimizers[change_points] & position_mask].view(np.int64)

    # Periodic text produces consecutive runs with the same anchor; merge them up to a bounded size.
    run_indices = np.union1d(
        _changes(anchors), _changes(change_points // (4 * num_candidates))
    )
    starts = change_points[run_indices]
    window_counts = np.append(starts[1:], len(minimizers)) - starts
    return (
        starts,
        window_counts,
        anchors[run_indices],
        np.append(run_indices[1:], len(change_points)) - run_indices,
    )


def _changes(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]]).nonzero()[0]


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered span at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _with_segment_bytes(
    distinct_segments: DataFrame, pieces: DataFrame, length: int
) -> DataFrame:
    """Extract the bytes of each distinct segment from the first piece that contains it."""
    size = (F.col("first.windows") + length - 1).alias("size")
    segments_by_piece = distinct_segments.groupBy("first.piece").agg(
        F.collect_list(
            F.struct("anchor", "segment", "weight", "first.start", size)
        ).alias("orders")
    )

    def extract_segments(batch: pa.RecordBatch) -> list:
        *metadata_columns, starts, sizes = batch["orders"].flatten().flatten()
        texts = batch["data"].to_pylist()
        row_indices = np.repeat(np.arange(len(texts)), batch["orders"].value_lengths())
        locations = zip(
            row_indices.tolist(), starts.to_numpy().tolist(), sizes.to_numpy().tolist()
        )
        return [
            *metadata_columns,
            sizes,
            [texts[row][start : start + size] for row, start, size in locations],
        ]

    schema = "anchor long, segment binary, weight long, size int, data binary"
    with_segments = pieces.join(segments_by_piece, "piece").select("data", "orders")
    return map_slices(with_segments, extract_segments, schema, column="data")


def _search_segments(segments: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return runs (segment, start, windows) of repeated windows.

    Segments with the same anchor are always searched in the same shard.
    """

    def search_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        shard, size = [], 0
        for _, group in groupby(rows, itemgetter(0)):
            for _, *segment in group:
                shard.append(segment)
                size += len(segment[-1])
            if size >= shard_bytes:
                yield from _search_shard(shard, length)
                shard, size = [], 0
        if shard:
            yield from _search_shard(shard, length)

    partitioned = segments.select("anchor", "segment", "weight", "data").repartition(
        "anchor"
    )
    schema = "segment binary, start int, windows int"
    return map_row_stream(
        partitioned.sortWithinPartitions("anchor"), search_partition, schema
    )


def _search_shard(shard: list, length: int) -> Iterable[tuple]:
    digests, segment_weights, contents = zip(*shard)
    offsets = lengths_to_offsets([len(content) for content in contents])
    window_counts = np.diff(offsets) - length + 1
    # Windows that cross a segment boundary get weight 0. Cap weights at 2, enough to detect a repeat.
    weights = np.zeros(offsets[-1], np.int8)
    weights[concat_ranges(offsets[:-1], window_counts)] = np.repeat(
        np.minimum(segment_weights, 2), window_counts
    )
    totals = compute_repeat_weights(
        np.frombuffer(b"".join(contents), np.uint8), weights, length
    )

    is_repeated = (weights > 0) & (totals > 1)
    bounds = np.union1d(_changes(is_repeated), offsets)
    starts = bounds[:-1][is_repeated[bounds[:-1]]]
    sizes = np.diff(bounds)[is_repeated[bounds[:-1]]]
    segment_indices = np.searchsorted(offsets, starts, "right") - 1
    return zip(
        [digests[i] for i in segment_indices],
        (starts - offsets[segment_indices]).tolist(),
        sizes.tolist(),
    )
