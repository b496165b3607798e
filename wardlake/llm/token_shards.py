"""Read and write a tokenised corpus as ORC shards sorted by document id.

    documents/   one file per shard: doc_id, shard, offset, n_tokens, token_ids
    shards/      each shard's `start`, its global token offset; written last

ORC stores a stripe's token ids as one stream with integer run-length encoding, which bit-packs
them to the minimum width. Stripes are read in parallel. Sorting by doc_id makes file, stripe and
row group statistics selective, and a Bloom filter on doc_id prunes what the statistics cannot.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.batches import (
    BATCH_BYTES,
    Batches,
    to_list_array,
    map_batches,
    slice_batches,
)
from wardlake.llm.documents import broadcast_if_small, doc_id, text_or_empty
from wardlake.llm.tokenizing import create_batch_encoder
from wardlake.sources.folder import Folder

STRIPE_BYTES = 16 << 20
ROWS_PER_INDEX_ENTRY = 1000

_DOCUMENTS_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, token_ids array<int>"
)
_SHARDS_SCHEMA = "shard int, start long"


def write_token_shards(
    docs: DataFrame,
    folder: Folder,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenise each text without truncation, append `end_id`, and write the ids to a new folder.

    A null or empty text produces only `end_id`. Every row is written: rows with the same doc_id are
    ordered by text hash, and null doc_ids sort last. Empty input produces an empty dataset.
    """
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    tokenizer_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def encode_partition(batches: Batches) -> Batches:
        if "encoder" not in tokenizer_state.value:
            tokenizer_state.value["encoder"] = create_batch_encoder(
                tokenizer_state.value["definition"]
            )
        encoder = tokenizer_state.value["encoder"]
        shard_id = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in slice_batches(batches, BATCH_BYTES):
            ids = encoder.encode(batch["text"])
            raw_offsets = ids.offsets.to_numpy()
            offsets = raw_offsets + np.arange(len(raw_offsets))
            columns = {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(batch), shard_id, np.int32),
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": to_list_array(
                    offsets, np.insert(ids.values.to_numpy(), raw_offsets[1:], end_id)
                ),
            }
            yield pa.record_batch(columns)
            tokens_written += offsets[-1]

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    texts = docs.select(doc_id(), text_or_empty())
    shards = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROWS_PER_INDEX_ENTRY,
        "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded = map_batches(shards, encode_partition, _DOCUMENTS_SCHEMA)
    encoded.write.options(**orc_options).orc((folder / "documents").path)

    shard_sizes = (
        _read_documents(folder).groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    )
    start_offset = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", start_offset.alias("start")).write.orc(
        (folder / "shards").path
    )


def read_token_shards(folder: Folder) -> DataFrame:
    """Return doc_id, start (the global token offset) and token_ids for each document.

    Filters on doc_id are pushed down to the ORC reader, which skips data using its indexes and
    Bloom filters.
    """
    shard_offsets = folder.spark.read.schema(_SHARDS_SCHEMA).orc(
        (folder / "shards").path
    )
    docs = _read_documents(folder).join(
        broadcast_if_small(shard_offsets, shard_offsets.count()), "shard"
    )
    return docs.select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "token_ids"
    )


def _read_documents(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(_DOCUMENTS_SCHEMA).orc((folder / "documents").path)
