"""Tests that MinHash connected components match a brute-force pairwise comparison."""

import random
from itertools import combinations
from unittest.mock import Mock, patch

import numpy as np
import pytest

from tests.llm.support import make_documents, replace_words, generate_text, table, words
from tests.support import assert_same_rows, values
from tests.support import settings as settings_of
from wardlake.llm.groups import components_within_groups
from wardlake.llm.near_dedup import MinHash, drop_near_duplicates, find_near_duplicates
from wardlake.llm.stars import star_components


def find_connected_components(nodes, has_edge) -> dict:
    roots = {node: node for node in nodes}
    for a, b in combinations(nodes, 2):
        if roots[a] != roots[b] and has_edge(a, b):
            low, high = sorted((roots[a], roots[b]))
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def brute_force_clusters(
    texts: dict, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    tokens = {n: text.encode().lower().split() for n, text in texts.items()}
    shingles = {
        n: {tuple(w[i : i + shingle_size]) for i in range(len(w) - shingle_size + 1)}
        for n, w in tokens.items()
    }
    roots = find_connected_components(
        texts,
        lambda a, b: 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b]),
    )
    return [(n, len(shingles[n]), roots[n], roots[n] == n) for n in texts]


@pytest.mark.parametrize("settings", [MinHash(), MinHash(3, 85, block_bytes=12_000)])
def test_matches_brute_force_on_near_threshold_cluster_and_chain(spark, settings):
    base_text = generate_text(150, 0)
    texts = [replace_words(base_text, 1 + n % 5, n) for n in range(200)] + [
        generate_text(150, 1)
    ]
    for step in range(25):
        texts.append(replace_words(texts[-1], 2, 1000 + step))
    texts += [
        f"{generate_text(60, 2)} {generate_text(20 + n, 100 + n)}" for n in range(60)
    ]
    texts = dict(enumerate(texts))
    expected = brute_force_clusters(texts, settings.shingle_words, settings.percent)
    assert 61 < sum(is_kept for *_, is_kept in expected) < 250
    assert (
        values(find_near_duplicates(make_documents(spark, texts.items()), settings))
        == expected
    )


def test_documents_that_share_only_boilerplate_are_never_compared(spark):
    texts = [f"{generate_text(60, 0)} {generate_text(90, n)}" for n in range(1, 600)]
    docs = make_documents(spark, enumerate([*texts, replace_words(texts[7], 2, 1)]))
    spy = Mock(wraps=components_within_groups)
    with patch("wardlake.llm.near_dedup.components_within_groups", spy):
        dropped = find_near_duplicates(docs).filter("NOT kept")
    assert values(dropped, "doc_id", "component_id") == [(599, 7)]
    assert spy.call_args_list[0].args[0].select("node").distinct().count() < 10


def test_similarity_threshold_is_inclusive(spark):
    first, second = words(102, 1), words(102, 2)
    texts = [" ".join(part) for part in (first, first[:87], second, second[:86])]
    result = find_near_duplicates(
        make_documents(spark, enumerate(texts)), MinHash(3, 85)
    )
    assert values(result, "n_shingles", "component_id") == [
        (84, 3),
        (85, 0),
        (100, 0),
        (100, 2),
    ]


def test_tiled_comparison_finds_sparse_edges_in_large_group(spark):
    def build_matcher(payloads):
        positions = np.array([int(payload) for payload in payloads])
        return lambda i: abs(positions[i + 1 :] - positions[i]) <= 1

    positions = {n: 0 if n < 150 else 3 * n - 2 * (n % 7 == 0) for n in range(400)}
    rows = [
        (1, node, str(position).encode(), 400 * 68)
        for node, position in positions.items()
    ]
    members = table(
        spark, rows, "group long, node long, payload binary, group_bytes long"
    )
    result = components_within_groups(members.drop("root"), build_matcher, 2000)
    expected = find_connected_components(
        positions, lambda a, b: abs(positions[a] - positions[b]) <= 1
    )
    roots = {node: node for node in positions} | dict(values(result))
    assert len({(roots[n], expected[n]) for n in positions}) == len(
        set(expected.values())
    )
    assert len(set(roots.values())) == len(set(expected.values()))


def test_star_components_connects_chains_and_hub_across_partitions(spark):
    node_ids = random.Random(0).sample(range(10_000), 600)
    chain = node_ids[:200]
    spokes = node_ids[200:500]
    pairs = node_ids[500:]
    edges = [*zip(chain, chain[1:]), *((spokes[0], spoke) for spoke in spokes)]
    edges += 2 * [*zip(pairs[::2], pairs[1::2])]
    components = [chain, spokes, *zip(pairs[::2], pairs[1::2])]
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = star_components(
            table(spark, edges, "a long, b long").select("a", "b"), 100
        )
    assert values(result) == sorted(
        (node, min(nodes)) for nodes in components for node in nodes
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(60_000, 3)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "A b"),
        (5, "a\tB "),
        (6, "a"),
        (7, "É"),
        (8, "é"),
    ]
    rows += [
        (9, long_text),
        (10, replace_words(long_text, 50, 1)),
        (11, "x y"),
        (11, "x y"),
        (None, "x y"),
    ]
    docs = make_documents(spark, rows)
    assert_same_rows(
        values(find_near_duplicates(docs), "doc_id", "n_shingles", "component_id"),
        [
            *[
                (1, 0, 1),
                (2, 0, 2),
                (3, 0, 3),
                (4, 1, 4),
                (5, 1, 4),
                (6, 1, 6),
                (7, 1, 7),
            ],
            *[
                (8, 1, 8),
                (9, 59_996, 9),
                (10, 59_996, 9),
                (11, 1, 11),
                (11, 1, 11),
                (None, 1, 11),
            ],
        ],
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert [n for (n,) in values(deduped, "doc_id")] == [1, 2, 3, 4, 6, 7, 8, 9, 11]


def test_empty_table_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()


def test_lsh_band_size_is_derived_from_threshold():
    assert (MinHash(percent=80).band_rows, MinHash(percent=85).band_rows) == (5, 6)
    assert MinHash(percent=100).least_agreement == MinHash().hashes
    with pytest.raises(ValueError, match="too few"):
        MinHash(percent=10, hashes=8).band_rows
