"""Queries that run each operator on a full input table and summarise its output per row.

The input directory holds documents, labels, benchmark and pages as `<table>.parquet`. Operators
write their files to the checkpoint directory. Tokenizer files are read from `tokenizer_dir`,
which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm import bpe, toxicity, warc
from wardlake.llm.batches import Batches, map_batches
from wardlake.llm.decontamination import detect_contamination
from wardlake.llm.documents import in_fold, read_table
from wardlake.llm.exact_dedup import find_exact_duplicates
from wardlake.llm.language_model import fit_language_model, score_documents
from wardlake.llm.near_dedup import MinHash, find_near_duplicates
from wardlake.llm.repeats import remove_repeats
from wardlake.llm.token_shards import read_token_shards, write_token_shards
from wardlake.llm.transducer import MergeList
from wardlake.operators.projection import alias_columns
from wardlake.sources.extract import EXTRACT_CLOCK
from wardlake.sources.scratch import get_checkpoint_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

# (number of folds, index of the held-out fold)
TOXICITY_HOLDOUT = (4, 2)
LANGUAGE_MODEL_HOLDOUT = (10, 0)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find which documents contain text from which benchmark items."""
    docs = read_table(spark, sf_dir, "documents")
    return detect_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    merges = MergeList.load(get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    decoded = bpe.round_trip(read_table(spark, sf_dir, "documents"), merges)
    return decoded.select(
        "doc_id",
        *alias_columns(
            n_tokens=F.size("token_ids").cast("long"),
            ids_sha256=F.sha2(
                F.array_join(F.col("token_ids").cast("array<string>"), ","), 256
            ),
            decoded_sha256=F.sha2("text", 256),
        ),
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC archives, normalise them, and summarise each record read back."""
    output_dir = get_checkpoint_folder(spark).fresh("warc-")
    pages = read_table(spark, sf_dir, "pages")
    with output_dir.workspace() as staging_dir:
        archives = warc.write_archives(pages, staging_dir, EXTRACT_CLOCK)
        warc.normalise_archives(archives, output_dir / "indexed")
    return warc.build_page_inventory(warc.read_records(output_dir / "indexed"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte count in long repeated substrings, and a digest of the rest."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        *alias_columns(
            n_removed=F.col("n_bytes") - F.length("kept"),
            n_spans=F.size("removed").cast("long"),
            kept_sha256=F.sha2("kept", 256),
        ),
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a toxicity model trained without the held-out fold."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(*TOXICITY_HOLDOUT)
    model = toxicity.fit_toxicity(
        docs.filter(~held_out), read_table(spark, sf_dir, "labels")
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a language model trained without the held-out fold."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(*LANGUAGE_MODEL_HOLDOUT)
    model = fit_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the representative of its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def token_shard_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token shards and read back each document's offset, size and checksum."""
    output_dir = get_checkpoint_folder(spark).fresh("tokens-")
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    docs = read_table(spark, sf_dir, "documents")
    write_token_shards(docs, output_dir, tokenizer_path, END_OF_DOCUMENT_ID)

    def compute_checksums(batches: Batches) -> Batches:
        for batch in batches:
            id_lists = batch["token_ids"]
            ids, offsets = (
                id_lists.values.to_numpy().astype("<i4", copy=False),
                id_lists.offsets.to_numpy(),
            )
            checksums = [
                zlib.crc32(ids[start:stop]) for start, stop in zip(offsets, offsets[1:])
            ]
            summary = batch.drop_columns("token_ids")
            summary = summary.append_column(
                "n_tokens", id_lists.value_lengths().cast(pa.int64())
            )
            yield summary.append_column("ids_crc32", pa.array(checksums, pa.int64()))

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(read_token_shards(output_dir), compute_checksums, schema)


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find near-duplicate components at 85% Jaccard similarity over three-word shingles."""
    settings = MinHash(shingle_words=3, percent=85)
    return find_near_duplicates(read_table(spark, sf_dir, "documents"), settings)
