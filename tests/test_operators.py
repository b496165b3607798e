"""Check the skew-safe operators against naive single-machine reference implementations."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_records, settings, values
from wardlake.operators import hot_keys
from wardlake.operators.components import connected_components
from wardlake.operators.cooccurrence import find_frequent_pairs
from wardlake.operators.latest import latest_per_key
from wardlake.operators.quantiles import quantile_neighbours
from wardlake.operators.tally import MetricsCollector
from wardlake.operators.timeline import SLICE, add_timeline_columns, add_balanced_slices
from wardlake.sources.literal import create_literal_df


@pytest.fixture(autouse=True)
def many_small_pieces(spark):
    """Disable partition coalescing and use small Arrow batches to simulate a large dataset."""
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
        },
    ):
        yield


@pytest.fixture
def chance():
    return random.Random(7)


def table(spark, schema: str, rows):
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_literal_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    ).repartition(4)


def skewed_key(rng) -> str:
    return "hot" if rng.random() < 0.5 else f"k{rng.randrange(40)}"


def test_latest_per_key_breaks_ties_on_all_columns(spark):
    df = table(
        spark,
        "key string, version int, value double",
        [
            ("a", 1, 9.0),
            ("a", 2, None),
            ("a", 2, 1.0),
            ("b", 1, 5.0),
            ("b", 1, math.nan),
        ]
        + [(None, None, 2.0), (None, 0, 1.0)],
    )
    latest_df = latest_per_key(df, ["key"], ["version"], rows=F.count("*"))
    assert_same_rows(
        values(latest_df), [("a", 2, 1.0, 3), ("b", 1, math.nan, 2), (None, 0, 1.0, 2)]
    )


@pytest.mark.parametrize("keep", [True, False])
@pytest.mark.parametrize("limit", [0, 100], ids=["shuffled", "broadcast"])
def test_filter_by_keys(spark, chance, monkeypatch, keep, limit):
    monkeypatch.setattr(hot_keys, "BUSIEST_KEYS", 3)
    rows = [(skewed_key(chance), number) for number in range(300)] + [(None, -1)]
    filter_keys = {"hot", "absent", *(f"k{number}" for number in range(0, 40, 3))}
    result_df = hot_keys.filter_by_keys(
        table(spark, "key string, number int", rows),
        table(spark, "key string", zip(filter_keys)),
        len(filter_keys),
        keep=keep,
        max_broadcast_keys=limit,
    )
    assert_same_rows(
        values(result_df), [row for row in rows if (row[0] in filter_keys) == keep]
    )


def test_group_value_matches_unordered_window(spark, chance):
    rows = [(skewed_key(chance), number) for number in range(3000)]
    group_sizes = Counter(key for key, _ in rows)
    result_df = hot_keys.with_group_value(
        table(spark, "key string, number int", rows),
        "key",
        "number",
        "size",
        F.sum,
        F.lit(1),
    )
    assert_same_rows(
        values(result_df), [(key, number, group_sizes[key]) for key, number in rows]
    )


@pytest.mark.parametrize("kept_share", [1, 0.1])
def test_timeline_matches_builtin_window_functions(spark, chance, kept_share):
    df = table(
        spark,
        "key string, time int, value int, kept boolean",
        (
            (
                skewed_key(chance),
                time,
                time if time % 37 == 0 else None,
                draw < kept_share,
            )
            for time, draw in enumerate(chance.random() for _ in range(400))
        ),
    )
    result_df = add_timeline_columns(
        add_balanced_slices(df, "key", ["time"]),
        "key",
        ["time"],
        following={"next_time": F.col("time")},
        totals={"number": F.lit(1)},
        latest={"last_value": F.col("value")},
        keep=None if kept_share == 1 else F.col("kept"),
    )
    window_spec = Window.partitionBy("key").orderBy("time")
    expected_df = df.select(
        "*",
        F.lead("time").over(window_spec),
        F.count("*").over(window_spec),
        F.last("value", ignorenulls=True).over(window_spec),
    )
    assert values(result_df) == values(expected_df.filter("kept"))


def test_duplicate_hot_key_rows_are_distributed_across_slices(spark):
    duplicates_df = spark.range(0, 4000, 1, 16).select(
        F.lit("hot").alias("key"), F.lit(1).alias("time")
    )
    slice_sizes = values(
        add_balanced_slices(duplicates_df, "key", ["time"]).groupBy(SLICE).count(),
        "count",
    )
    assert max(slice_sizes)[0] <= 1500


def test_quantile_neighbours_are_exact(spark, chance):
    groups = {
        "single": [3.5],
        "even": [1.0, 2.0, 4.0, 5.0],
        "tied": [0.0] * 50 + [-0.0, 1.0, -1.0],
        "crowded": [1 + step * 2**-50 for step in range(300)] + [1.0001],
        "wide": [
            chance.uniform(-1, 1) * 10 ** chance.randrange(-300, 300)
            for _ in range(300)
        ],
        "endless": [-math.inf, 1.0, math.inf, math.inf],
    }
    rows = ((name, value) for name, samples in groups.items() for value in samples)
    probabilities = [0, 0.25, 0.5, 1]
    neighbours = quantile_neighbours(
        table(spark, "group string, value double", rows), probabilities
    )
    for name, samples in groups.items():
        ranks = (probability * (len(samples) - 1) for probability in probabilities)
        sorted_samples = sorted(samples)
        assert neighbours[name] == [
            (sorted_samples[int(rank)], sorted_samples[math.ceil(rank)])
            for rank in ranks
        ]


def test_connected_components_on_chain_star_and_ring_graphs(spark, chance):
    nodes = [f"n{i:03d}" for i in range(260)] + ["é", "Z"]
    chance.shuffle(nodes)
    chain = nodes[:150]
    star = nodes[150:250]
    ring = nodes[250:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += zip(ring, np.roll(ring, 1).tolist())
    result_df = connected_components(table(spark, "a string, b string", edges))
    expected = {
        node: min(component)
        for component in (chain, star, ring)
        for node in sorted(component)[1:]
    }
    assert values(result_df) == sorted(expected.items())


def test_frequent_pairs_match_brute_force_counts(spark, chance):
    items = [f"i{i}" for i in range(25)]
    baskets = [
        items,
        [],
        *(chance.sample(items, chance.randrange(1, 7)) for _ in range(200)),
    ]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    result_df = find_frequent_pairs(
        table(spark, "basket int, items array<string>", enumerate(baskets)), 5
    )
    assert values(result_df) == sorted(
        (a, b, count, support[a], support[b])
        for (a, b), count in pair_counts.items()
        if count >= 5
    )


def test_frequent_pairs_on_large_baskets_with_rare_items(spark, chance):
    common_items = [f"c{i:03d}" for i in range(200)]
    rare_items_by_basket = [
        [f"rare {basket} {i}" for i in range(5000)] for basket in range(14)
    ]
    baskets = [
        chance.sample(common_items, 150) + rare_items
        for rare_items in rare_items_by_basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket[:150]), 2)
    )
    result_df = find_frequent_pairs(
        table(spark, "basket int, items array<string>", enumerate(baskets)), 10
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 10
    )
    assert values(result_df, "item_a", "item_b", "together") == expected != []


def test_metrics_collector_counts_rows_at_multiple_points_in_one_job(spark):
    metrics = MetricsCollector()
    df = metrics.watch(spark.range(10), read=F.count("*")).filter("id < 3")
    collect_records(metrics.watch(df, kept=F.count("*")))
    assert metrics.result() == {"read": 10, "kept": 3}
