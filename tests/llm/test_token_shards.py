"""Tests that shards store the tokenizers library's ids, in order, in the expected ORC layout."""

import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import assert_same_rows, get_executed_plan, read_rows, values
from wardlake.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    token_shard_round_trip,
    get_tokenizer_path,
)
from wardlake.llm.token_shards import read_token_shards, write_token_shards
from wardlake.llm.tokenizing import WordEncoder, create_batch_encoder
from wardlake.sources.folder import Folder

FRAGMENTS = [*"aAsStÉéßİıǅΣς中😀1²'.,<|> \n ̸́\x1c", "<|endoftext|>", "<|ENDOFTEXT|>"]


def expected_token_layout(rows, tokenizer_name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    offset = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, offset, ids
        offset += len(ids)


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(get_tokenizer_path(WORD_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    return create_batch_encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    word_encoder, tokenizer = encoders
    assert isinstance(word_encoder, WordEncoder)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert word_encoder.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_writes_all_edge_case_rows_in_order(spark, tmp_path, name):
    rows = [
        (-4, generate_text(100_000, 1)),
        *enumerate(EDGE_CASE_TEXTS),
        (9, "twice"),
        (9, "twice"),
        (None, "z"),
    ]
    folder = Folder(spark, str(tmp_path))
    write_token_shards(
        make_documents(spark, rows[::-1]), folder, get_tokenizer_path(name), end_id=2
    )
    assert_same_rows(
        values(read_token_shards(folder)), expected_token_layout(rows, name)
    )


def test_empty_table_writes_empty_store(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    write_token_shards(
        make_documents(spark, []), folder, get_tokenizer_path(WORD_TOKENIZER), end_id=2
    )
    assert read_token_shards(folder).isEmpty()


def test_files_have_stripes_row_indexes_and_bloom_filters(spark, tmp_path):
    docs = spark.range(8000).selectExpr(
        "2 * id AS doc_id", "sha2(string(id), 512) AS text"
    )
    folder = Folder(spark, str(tmp_path))
    write_token_shards(
        docs, folder, get_tokenizer_path(WORD_TOKENIZER), 2, stripe_bytes=64 << 10
    )

    largest_file = max(
        tmp_path.glob("documents/*.orc"), key=lambda path: path.stat().st_size
    )
    orc = spark._jvm.org.apache.orc.OrcFile
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(largest_file))
    reader = orc.createReader(hadoop_path, orc.readerOptions(hadoop_conf))
    assert len(reader.getStripes()) > 1
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    doc_id_streams = {
        s.getKind().name() for s in footer.getStreamsList() if s.getColumn() == 1
    }
    assert {"ROW_INDEX", "BLOOM_FILTER_UTF8"} <= doc_id_streams
    assert (
        footer.getColumns(footer.getColumnsCount() - 1).getKind().name() == "DIRECT_V2"
    )

    filtered = read_token_shards(folder).filter("doc_id = 4242")
    assert (
        "EqualTo(doc_id,4242)" in get_executed_plan(filtered) and filtered.count() == 1
    )


def test_query_returns_token_offsets_and_checksums(spark, tiny_extract):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(tiny_extract, "documents")
    )
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, offset, ids in expected_token_layout(rows, WORD_TOKENIZER)
    ]
    assert values(token_shard_round_trip(spark, tiny_extract)) == expected
