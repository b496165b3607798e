"""Tests for exact deduplication and its extendible hash index."""

import pytest

from tests.llm.support import make_documents, generate_text, sha256, table
from tests.support import assert_same_rows, get_executed_plan, values
from wardlake.llm.exact_dedup import (
    HashIndex,
    build_directory,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from wardlake.sources.folder import Folder


def test_keeps_longest_duplicate_and_breaks_ties_by_id(spark):
    long_text = generate_text(200_000, 1)
    rows = [(1, "ab c"), (2, "a\tb\r\nc"), (3, "a b\v\fc"), (4, "ab c"), (5, "AB C")]
    rows += [
        (6, None),
        (7, ""),
        (8, " "),
        (9, long_text),
        (10, long_text + "."),
        (11, long_text),
    ]
    result = find_exact_duplicates(make_documents(spark, rows))
    assert values(result, "doc_id", "keep_id", "group_size", "kept") == [
        *[
            (1, 2, 3, False),
            (2, 2, 3, True),
            (3, 2, 3, False),
            (4, 4, 1, True),
            (5, 5, 1, True),
        ],
        *[(6, 8, 3, False), (7, 8, 3, False), (8, 8, 3, True)],
        *[(9, 9, 2, True), (10, 10, 1, True), (11, 9, 2, False)],
    ]
    assert dict(values(result, "doc_id", "text_sha256"))[3] == sha256("abc")
    assert "Python" not in get_executed_plan(
        result
    ) and "Arrow" not in get_executed_plan(result)


@pytest.mark.parametrize("key_bits", [62, 2])
def test_hash_collisions_and_overflow_pages_do_not_affect_results(spark, key_bits):
    texts = {
        n: "the hot text" if n % 3 == 0 else generate_text(6, n % 100)
        for n in range(450)
    }
    groups = {text: [n for n in texts if texts[n] == text] for text in texts.values()}
    result = find_exact_duplicates(
        make_documents(spark, texts.items()), bucket_bytes=4500, key_bits=key_bits
    )
    expected = [
        (n, groups[t][0], len(groups[t]), n == groups[t][0]) for n, t in texts.items()
    ]
    assert values(result, "doc_id", "keep_id", "group_size", "kept") == expected


def test_directory_doubling_splits_only_overflowing_buckets(spark):
    keys = [0b0000] * 3 + [0b0100, 0b1000]
    records = table(
        spark, [(key, "x" * 44) for key in keys], "key long, content string"
    )
    directory, depth = build_directory(records, bucket_bytes=600, key_bits=4)
    assert depth == 4 and directory.count() == 16
    buckets = values(
        directory.drop("slot").distinct(), "bucket", "local_depth", "pages"
    )
    assert buckets == [(0, 4, 2), (1, 4, 1), (2, 3, 1), (4, 2, 1), (8, 1, 1)]


def test_persisted_index_finds_duplicates_in_new_documents(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    corpus = make_documents(spark, enumerate(["rare", "other", *["hot"] * 50]))
    HashIndex.build(corpus, folder, bucket_bytes=2000, key_bits=1)
    new_docs = make_documents(
        spark, [(70, "h o t"), (71, "rare"), (72, "new"), (73, None)]
    )
    assert values(HashIndex(folder).look_up(new_docs)) == [(70, 2), (71, 0)]


def test_deduplicates_repeated_rows_with_shared_or_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
        (2, "d"),
    ]
    docs = make_documents(spark, rows)
    assert find_exact_duplicates(docs).count() == 7
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_same_rows(
        values(deduped, "doc_id", "text"), [(1, "a"), (1, "b"), (None, "c"), (2, "d")]
    )


def test_empty_table_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents(spark, [])).isEmpty()
