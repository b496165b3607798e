"""Pipeline that turns raw documents into clean, tokenised training text.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. The four
filter stages return the retained rows unchanged, including any extra columns. Null and empty texts
are treated as duplicates of each other and reduced to one row, as are duplicate rows. Empty input
produces empty output. `sf_dir` contains the documents, labels and benchmark tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm import bpe
from wardlake.llm.decontamination import drop_contaminated
from wardlake.llm.documents import read_table
from wardlake.llm.exact_dedup import drop_exact_duplicates
from wardlake.llm.near_dedup import drop_near_duplicates
from wardlake.llm.queries import BYTE_TOKENIZER, get_tokenizer_path
from wardlake.llm.toxicity import drop_toxic, fit_toxicity
from wardlake.llm.transducer import MergeList
from wardlake.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the input documents and drop those it classifies as toxic."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster linked by Jaccard similarity >= 80% on five-word shingles."""
    return drop_near_duplicates(docs)


def remove_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, token_ids, the decoded text and n_tokens for each document."""
    merges = MergeList.load(get_tokenizer_path(BYTE_TOKENIZER))
    return bpe.round_trip(docs, merges).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_quotes),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, writing each result to the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
