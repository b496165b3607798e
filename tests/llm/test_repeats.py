"""Tests that repeated substring removal matches a brute-force sliding-window count."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    generate_text,
    sha256,
)
from tests.support import assert_same_rows, read_rows, collect_records, values
from wardlake.llm.bwt import build_lcp_array, build_suffix_array
from wardlake.llm.queries import repeated_passages
from wardlake.llm.repeats import remove_repeats


def reference_remove_repeats(rows, min_len):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        t[i : i + min_len] for _, t in texts for i in range(len(t) - min_len + 1)
    )
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - min_len + 1):
            if counts[text[i : i + min_len]] > 1:
                mask[i : i + min_len] = b"x" * min_len
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield doc_id, len(text), spans, bytes(
            b for b, removed in zip(text, mask) if not removed
        )


def assert_removal_matches_reference(spark, rows, min_len, **options):
    result = collect_records(
        remove_repeats(make_documents(spark, rows), min_len, **options)
    )
    for row in result:
        row["removed"] = [(span["start"], span["stop"]) for span in row["removed"]]
    assert_same_rows(
        (tuple(row.values()) for row in result), reference_remove_repeats(rows, min_len)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(["a", "b", "ab" * 20, "z" * 30]), min_size=1),
    st.integers(1, 70),
)
def test_lcp_array_matches_naive_suffix_sort(parts, limit):
    text = "".join(parts) + "\0"
    symbols = np.frombuffer(text.encode(), np.uint8).astype(np.uint16)
    suffixes = sorted(text[i:] for i in range(len(text)))
    expected = [
        min(limit, len(os.path.commonprefix(pair)))
        for pair in zip(suffixes, suffixes[1:])
    ]
    bwt = symbols[build_suffix_array(symbols, limit) - 1]
    assert build_lcp_array(bwt, limit).tolist() == [0, *expected]


def test_repeat_must_reach_min_length_within_one_document(spark):
    rng = random.Random(1)
    full, short, split = (
        "".join(rng.choices("abcdefgh", k=k)) for k in (400, 399, 400)
    )
    texts = [
        f"1{full}2",
        f"3{full}4",
        f"5{short}6",
        f"7{short}8",
        split,
        split[:200],
        split[200:],
    ]
    result = remove_repeats(make_documents(spark, enumerate(texts)))
    assert [retained for _, retained in values(result, "doc_id", "kept")] == [
        text.encode() for text in ["12", "34", *texts[2:]]
    ]


def test_repeats_are_matched_by_bytes_not_words(spark):
    short, full = (
        " ".join(f"{stem}{n:02}" for n in range(60)) for stem in ("ab", "cdefg")
    )
    texts = [f"1{short}2", f"3{short}4", f"5{full}6", f"7{full}8", full.upper()]
    result = remove_repeats(make_documents(spark, enumerate(texts)))
    sizes = [
        (size, len(retained))
        for _, size, retained in values(result, "doc_id", "n_bytes", "kept")
    ]
    assert sizes == [(301, 301), (301, 301), (481, 2), (481, 2), (479, 479)]


def test_handles_edge_cases_overlaps_and_split_multibyte_characters(spark):
    passage = generate_text(90, 1)
    long_text = generate_text(30_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 400,
        "b" * 401,
        "cd" * 40_000,
        f"{passage} | {passage}",
    ]
    texts += [
        f"é{generate_text(80, 3)}é",
        f"©{generate_text(80, 3)}ü",
        long_text,
        replace_words(long_text, 200, 1),
    ]
    rows = [
        *enumerate(texts),
        (50, generate_text(70, 4)),
        (50, generate_text(70, 4)),
        (50, generate_text(70, 5)),
    ]
    assert_removal_matches_reference(
        spark, [*rows, (None, generate_text(70, 6) + passage)], 400
    )


def test_long_duplicates_retain_only_differing_bytes(spark):
    long_text = generate_text(300_000, 1)
    result = remove_repeats(
        make_documents(spark, [(1, f"{long_text}!"), (2, f"?{long_text}")])
    )
    assert values(result, "doc_id", "kept") == [(1, b"!"), (2, b"?")]


def test_removes_passage_whose_occurrences_exceed_shard_size(spark):
    passage = generate_text(12, 0)
    rows = [
        (n, f"{generate_text(9, n // 2)} {passage} {generate_text(9, 1000 + n)}")
        for n in range(2, 200)
    ]
    assert_removal_matches_reference(spark, rows, 40, shard_bytes=2000)


@pytest.mark.parametrize("length", [1, 12])
def test_removes_short_repeats_on_small_alphabet(spark, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("ab", k=n)) + chr(70 + n)) for n in range(50)]
    assert_removal_matches_reference(spark, rows, length)


def test_empty_table_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).isEmpty()


def test_query_returns_per_document_summary(spark, tiny_extract):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(tiny_extract, "documents")
    ]
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained))
        for doc_id, size, spans, retained in reference_remove_repeats(rows, 400)
    ]
    assert_same_rows(values(repeated_passages(spark, tiny_extract)), expected)
