"""Tests that benchmark items are detected at any position, with no false positives."""

import pytest

from tests.llm.support import make_documents, generate_text, table, words
from tests.support import assert_same_rows, values
from wardlake.llm.decontamination import detect_contamination, drop_contaminated


def items(spark, rows):
    return table(spark, rows, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [1 << 20, 20_000])
def test_detects_items_of_any_size_at_threshold_but_not_below(spark, block_bytes):
    shingle_counts = [5, 10, 20, 35, 70, 150, 300, 600] * 3
    item_words = {
        n: words(shingles + 4, n) for n, shingles in enumerate(shingle_counts)
    }
    rows = []
    for n, shingles in enumerate(shingle_counts):
        for doc_id, prefix_len in (
            (n, shingles * 4 // 5 + 4),
            (100 + n, shingles * 4 // 5 + 3),
        ):
            parts = [
                generate_text(n * 200, 500),
                *item_words[n][:prefix_len],
                generate_text(n, 501),
            ]
            rows.append((doc_id, " ".join(parts)))
    benchmark = items(spark, [(n, " ".join(item)) for n, item in item_words.items()])
    result = detect_contamination(
        make_documents(spark, rows), benchmark, block_bytes=block_bytes
    )
    expected_matches = [(n, True, [n], 0.8) for n in item_words]
    assert values(result) == expected_matches + [
        (100 + n, False, [], 0.0) for n in item_words
    ]


def test_detects_item_despite_case_punctuation_and_inserted_text(spark):
    item = words(50, 1)
    segments = [" ".join(item[:25]), generate_text(100_000, 2), " ".join(item[25:])]
    rows = [
        (1, "“" + ",\n".join(item).upper() + "”"),
        (2, " ".join(segments)),
        (3, segments[0]),
    ]
    result = detect_contamination(
        make_documents(spark, rows), items(spark, [(7, " ".join(item))])
    )
    assert values(result, "doc_id", "containment") == [(1, 1.0), (2, 42 / 46), (3, 0.0)]


@pytest.mark.parametrize("length", [5, 8, 21])
def test_detects_same_item_in_adjacent_documents(spark, length):
    item = generate_text(length, 14)
    docs = make_documents(spark, [(n, item) for n in range(64)]).coalesce(1)
    # The longer item makes the windows for the 21-word item span more than one document.
    result = detect_contamination(
        docs, items(spark, [(7, item), (8, generate_text(36, 2))])
    )
    assert values(result) == [(n, True, [7], 1.0) for n in range(64)]


def test_detects_minimum_length_match_between_shorter_documents(spark):
    item = words(24, 1)
    rows = [
        (n, " ".join(item[:prefix_len]))
        for n, prefix_len in enumerate([20, 0, 20, 19, 1] * 8)
    ]
    docs = make_documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    result = detect_contamination(docs, items(spark, [(7, " ".join(item))]))
    assert values(result, "doc_id", "containment") == list(
        enumerate([0.8, 0, 0.8, 0, 0] * 8)
    )


def test_handles_edge_case_rows(spark):
    item = generate_text(12, 1)
    rows = [
        (1, None),
        (2, "?!"),
        (3, item),
        (3, item),
        (3, "clean"),
        (None, item),
        (4, "Yes sir."),
    ]
    docs = make_documents(spark, [*rows, (5, "yes sir he said and then left")])
    benchmark = items(
        spark, [(1, item), (1, item), (2, item), (3, None), (4, ""), (5, "yes, sir")]
    )
    assert_same_rows(
        values(detect_contamination(docs, benchmark), "doc_id", "item_ids"),
        [
            (1, []),
            (2, []),
            (3, [1, 2]),
            (3, [1, 2]),
            (3, []),
            (None, [1, 2]),
            (4, [5]),
            (5, []),
        ],
    )
    filtered = drop_contaminated(docs, benchmark)
    assert filtered.columns == docs.columns
    assert values(filtered, "doc_id") == [(1,), (2,), (3,), (5,)]


def test_handles_empty_tables(spark):
    assert detect_contamination(
        make_documents(spark, []), items(spark, [(1, generate_text(9, 1))])
    ).isEmpty()
    result = detect_contamination(
        make_documents(spark, [(1, generate_text(9, 1))]), items(spark, [])
    )
    assert values(result) == [(1, False, [], 0.0)]
