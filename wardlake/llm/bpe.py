"""BPE encoding and decoding for DataFrames. Each task streams its texts through a transducer."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    slice_batches,
    unpack_ids,
)
from wardlake.llm.documents import doc_id, text_or_empty
from wardlake.llm.transducer import Decoder, Encoder, MergeList

_CHUNK_LENGTH = 8192
_ENCODED_SCHEMA = "doc_id long, token_ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"


def encode(docs: DataFrame, merges: MergeList) -> DataFrame:
    """Tokenize each document and return (doc_id, token_ids).

    No tokens are added and no text is truncated. Special token strings are encoded as their
    tokens. Null and empty texts produce an empty list. Rows are encoded independently, so
    duplicate rows and null ids are preserved, and empty input returns no rows.
    """
    texts = docs.select(doc_id(), text_or_empty())
    return map_batches(
        texts, lambda batches: _encode_batches(batches, merges), _ENCODED_SCHEMA
    )


def decode(encoded: DataFrame, merges: MergeList) -> DataFrame:
    """Decode each row's token ids and return (doc_id, token_ids, text).

    A null list decodes to an empty string; null and unknown token ids are skipped.
    """
    tokens = encoded.select(doc_id(), F.col("token_ids").cast("array<int>"))
    return map_batches(
        tokens, lambda batches: _decode_batches(batches, merges), _DECODED_SCHEMA
    )


def round_trip(docs: DataFrame, merges: MergeList) -> DataFrame:
    """Encode and then decode documents, using one Python worker per task instead of two."""
    texts = docs.select(doc_id(), text_or_empty())
    return map_batches(
        texts,
        lambda batches: _decode_batches(_encode_batches(batches, merges), merges),
        _DECODED_SCHEMA,
    )


def _encode_batches(batches: Batches, merges: MergeList) -> Batches:
    encoder = Encoder(merges)
    for batch in slice_batches(batches):
        packed_ids = [
            b"".join(
                encoder.feed(chunk, is_last) for chunk, is_last in _iter_chunks(text)
            )
            for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "token_ids": unpack_ids(packed_ids)}
        )


def _decode_batches(batches: Batches, merges: MergeList) -> Batches:
    decoder = Decoder(merges)
    for batch in batches:
        token_ids = batch["token_ids"].flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(
            pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
        )
        texts = [
            "".join(
                decoder.feed(chunk.tolist(), is_last)
                for chunk, is_last in _iter_chunks(token_ids[start:stop])
            )
            for start, stop in zip(offsets, offsets[1:])
        ]
        yield batch.append_column("text", pa.array(texts, pa.string()))


def _iter_chunks(values: Sequence) -> Iterator[tuple[Sequence, bool]]:
    """Yield (chunk, is_last) pairs. Empty input yields one empty chunk."""
    for start in range(0, max(1, len(values)), _CHUNK_LENGTH):
        yield values[start : start + _CHUNK_LENGTH], start + _CHUNK_LENGTH >= len(
            values
        )
