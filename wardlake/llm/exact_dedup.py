"""Exact deduplication with an extendible hash index, using only built-in DataFrame functions.

The index (Fagin et al., "Extendible Hashing", 1979) consists of two tables in shared storage. The
*directory* maps a key's leading bits to a bucket, and doubles while any bucket exceeds capacity.
The *entries* are written by the task that owns the bucket's key range, which compares texts with
the same key byte for byte and resolves collisions by chaining. Splitting cannot separate
identical texts, so a bucket still over capacity gets overflow pages, each processed independently.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.documents import doc_key, filter_documents, text_or_empty
from wardlake.operators.projection import alias_columns
from wardlake.sources.folder import Folder
from wardlake.sources.scratch import get_checkpoint_folder, materialize

WHITE_SPACE = " \t\n\v\f\r"
BUCKET_BYTES = 2 << 20
KEY_BITS = 62

_ENTRY_OVERHEAD_BYTES = 256
# A larger corpus gets larger buckets, which keeps the directory small enough to broadcast.
_MAX_INITIAL_DEPTH = 16
# Hash keys are uniform, so a bucket still over capacity after this many splits holds duplicates.
_MAX_DOUBLINGS = 3
_PAGE_KEYS = ["bucket", "page"]
_LAYOUT_FILE = "layout.json"


def find_exact_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 (of normalised text) for each row.

    Texts are compared ignoring ASCII whitespace, so null, empty and blank texts form one group.
    Exactly one row per group is kept, even among identical rows: the longest in code points, with
    ties broken by smallest id, nulls last. Texts are compared in full regardless of length, and
    empty input returns no rows. `options` are passed to `HashIndex.build` and never affect the
    result.
    """
    results = _build_temp_index(docs, **options).verdicts()
    return results.select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, preserving all columns."""
    return filter_documents(docs, _build_temp_index(docs).verdicts())


def _build_temp_index(docs: DataFrame, **options: int) -> HashIndex:
    return HashIndex.build(
        docs, get_checkpoint_folder(docs.sparkSession).fresh("index-"), **options
    )


class HashIndex:
    """An extendible hash index, persisted to a folder so later jobs can reuse it."""

    def __init__(self, folder: Folder):
        self._layout = json.loads(folder.read_note(_LAYOUT_FILE))
        self.directory = folder.spark.read.parquet((folder / "directory").path)
        self.entries = folder.spark.read.parquet((folder / "entries").path)

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: Folder,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = KEY_BITS,
    ) -> HashIndex:
        """Build the index in a new folder, shuffling the document texts once."""
        records = _build_records(docs, key_bits)
        directory, depth = build_directory(records, bucket_bytes, key_bits)
        directory.write.parquet((folder / "directory").path)
        page = F.pmod(F.xxhash64("claim", F.spark_partition_id()), F.col("pages"))
        paged_records = _assign_buckets(records, directory, depth, key_bits).withColumn(
            "page", page
        )
        _build_index_entries(paged_records.repartition(*_PAGE_KEYS)).write.parquet(
            (folder / "entries").path
        )
        folder.write_note(
            _LAYOUT_FILE, json.dumps({"depth": depth, "key_bits": key_bits})
        )
        return cls(folder)

    def verdicts(self) -> DataFrame:
        """Return doc, keep_id, group_size, kept and text_sha256 for each indexed row."""
        members = _with_duplicate_groups(self.entries).select(
            "*", F.posexplode("members").alias("position", "member")
        )
        is_kept = (F.col("position") == 0) & (F.col("page") == F.col("winner.page"))
        return members.select(
            "member.doc", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
        )

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, keep_id) for documents whose normalised text is already indexed.

        The index does not generally store texts, so key collisions are resolved by SHA-256.
        """
        join_keys = ["bucket", "key", "text_sha256"]
        canonical_entries = _with_duplicate_groups(self.entries).filter(
            F.col("page") == F.col("winner.page")
        )
        probes = _assign_buckets(
            _build_records(docs, self._layout["key_bits"]),
            self.directory,
            **self._layout,
        )
        matches = probes.withColumn("text_sha256", F.sha2("content", 256)).join(
            canonical_entries, join_keys
        )
        return matches.select("claim.doc.doc_id", "keep_id")


def _build_records(docs: DataFrame, key_bits: int) -> DataFrame:
    """Return normalised `content`, its hash `key`, and the sort key `claim` (lowest is kept)."""
    content = text_or_empty()
    for char in WHITE_SPACE:
        content = F.replace(content, F.lit(char))
    priority_cols = alias_columns(
        shortness=-F.length(text_or_empty()), anonymous=F.isnull("doc_id")
    )
    records = docs.select(
        *alias_columns(content=content, claim=F.struct(*priority_cols, doc_key()))
    )
    return records.withColumn(
        "key", F.shiftrightunsigned(F.xxhash64("content"), 64 - key_bits)
    )


def _directory_slot(depth: int, key_bits: int) -> Column:
    return F.shiftright("key", key_bits - depth).alias("slot")


def build_directory(
    records: DataFrame, bucket_bytes: int, key_bits: int
) -> tuple[DataFrame, int]:
    """Build the directory (slot, local_depth, bucket, pages) and return it with its global depth.

    `records` has key and content. The initial depth is the largest at which the average bucket
    still exceeds capacity. Each doubling copies every slot, but only buckets over capacity are
    split; the others are shared by both slots.
    """
    record_bytes = F.octet_length("content").cast("long") + _ENTRY_OVERHEAD_BYTES
    record_sizes = materialize(records.select("key", record_bytes.alias("size")))
    total_bytes = record_sizes.agg(F.sum("size")).first()[0] or 0
    bucket_bytes = max(bucket_bytes, total_bytes // 2 ** (_MAX_INITIAL_DEPTH + 1) + 1)
    depth = min(key_bits, max(1, total_bytes // bucket_bytes).bit_length() - 1)
    max_depth = min(key_bits, depth + _MAX_DOUBLINGS)
    over_capacity = F.col("load") > bucket_bytes

    def compute_slot_loads(depth: int) -> DataFrame:
        return record_sizes.groupBy(_directory_slot(depth, key_bits)).agg(
            F.sum("size").alias("slot_load")
        )

    slots = records.sparkSession.range(1 << depth).toDF("slot")
    directory = materialize(
        slots.join(compute_slot_loads(depth), "slot", "left").select(
            "slot",
            *alias_columns(local_depth=F.lit(depth), load=F.zeroifnull("slot_load")),
        )
    )
    while depth < max_depth and not directory.filter(over_capacity).isEmpty():
        depth += 1
        child_slots = F.explode(F.array(F.col("slot") * 2, F.col("slot") * 2 + 1))
        doubled = directory.withColumn("slot", child_slots).join(
            compute_slot_loads(depth), "slot", "left"
        )
        split_cols = alias_columns(
            local_depth=F.when(over_capacity, depth).otherwise(F.col("local_depth")),
            load=F.when(over_capacity, F.zeroifnull("slot_load")).otherwise(
                F.col("load")
            ),
        )
        directory = materialize(doubled.select("slot", *split_cols))

    slots_per_bucket = F.pow(F.lit(2), depth - F.col("local_depth")).cast("long")
    bucket_cols = alias_columns(
        bucket=F.col("slot") - F.col("slot") % slots_per_bucket,
        pages=F.greatest(F.ceil(F.col("load") / bucket_bytes), F.lit(1)),
    )
    return directory.select("slot", "local_depth", *bucket_cols), depth


def _assign_buckets(
    records: DataFrame, directory: DataFrame, depth: int, key_bits: int
) -> DataFrame:
    """Add each record's `bucket`, and that bucket's number of `pages`."""
    return records.select("*", _directory_slot(depth, key_bits)).join(
        F.broadcast(directory), "slot", "left"
    )


def _build_index_entries(paged_records: DataFrame) -> DataFrame:
    """Build one entry per page and distinct content; only overflow pages store the content."""
    entries = paged_records.groupBy(*_PAGE_KEYS, "key", "content", "pages").agg(
        F.sort_array(F.collect_list("claim")).alias("members")
    )
    return entries.select(
        *_PAGE_KEYS,
        "key",
        "members",
        *alias_columns(
            link=F.row_number().over(
                Window.partitionBy(*_PAGE_KEYS, "key").orderBy("content")
            ),
            text_sha256=F.sha2("content", 256),
            content=F.when(F.col("pages") > 1, F.col("content")),
        ),
    )


def _with_duplicate_groups(entries: DataFrame) -> DataFrame:
    """Add `group_size`, `winner` and `keep_id`, merging identical content across overflow pages."""
    num_members = F.size("members").cast("long")
    top_member = F.struct(F.col("members")[0].alias("claim"), "page")
    single_page_entries = entries.filter(F.isnull("content")).select(
        "*", *alias_columns(group_size=num_members, winner=top_member)
    )

    overflow_entries = entries.filter(F.isnotnull("content"))
    groups = overflow_entries.groupBy("bucket", "key", "content").agg(
        *alias_columns(group_size=F.sum(num_members), winner=F.min(top_member)),
        F.collect_list(F.struct("page", "link")).alias("places"),
    )
    entry_groups = groups.select(
        "bucket", "key", "group_size", "winner", F.inline("places")
    )
    merged = single_page_entries.unionByName(
        overflow_entries.join(entry_groups, [*_PAGE_KEYS, "key", "link"])
    )
    return merged.withColumn("keep_id", F.col("winner.claim.doc.doc_id"))
