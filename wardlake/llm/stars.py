"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The steps never
increase the edge count, and shorten paths geometrically. Each node's edges are salted to avoid
skew, so even a high-degree node is never processed by a single task. Before a step's output is
written, each task contracts its edges locally, which eliminates most iterations.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.batches import Batches
from wardlake.operators.projection import alias_columns
from wardlake.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000

_SALTS_PER_TASK = 32


def star_components(
    input_edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` to its `root`, the minimum node id in its connected component.

    `input_edges` should be materialized and have two long columns. Each root maps to itself.
    """
    num_tasks = max(1, math.ceil(input_edges.count() / edges_per_task))

    def contract_and_materialize(edges: DataFrame) -> DataFrame:
        coalesced = edges.toDF("node", "root").coalesce(num_tasks)
        stars = coalesced.mapInArrow(
            lambda b: _contract_edges(b, edges_per_task), "node long, root long"
        )
        return materialize(stars)

    edges, num_salts = input_edges.toDF("node", "root"), _SALTS_PER_TASK * num_tasks
    while True:
        edges = contract_and_materialize(
            _small_star(
                contract_and_materialize(_large_star(edges, num_salts)), num_salts
            ).distinct()
        )
        if _find_unconverged_nodes(edges).coalesce(num_tasks).isEmpty():
            roots = edges.select("root", "root").distinct().coalesce(num_tasks)
            return materialize(edges.union(roots))


def _with_min_neighbour(edges: DataFrame, num_salts: int) -> DataFrame:
    salted = edges.withColumn("salt", F.pmod(F.xxhash64("root"), F.lit(num_salts)))
    min_neighbours = salted.groupBy("node", "salt").agg(
        F.min(F.least("node", "root")).alias("least")
    )
    min_neighbours = min_neighbours.withColumn(
        "least", F.min("least").over(Window.partitionBy("node"))
    )
    return salted.join(min_neighbours, ["node", "salt"])


def _large_star(edges: DataFrame, num_salts: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(
        edges.union(edges.select("root", "node")), num_salts
    )
    return neighbours.filter(F.col("root") > F.col("node")).select("root", "least")


def _small_star(edges: DataFrame, num_salts: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return _with_min_neighbour(edges, num_salts).select(source_node, "least")


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with multiple outgoing edges, and roots with any outgoing edge."""
    roles = edges.select("node", *alias_columns(roots=F.lit(1), is_root=F.lit(0)))
    roles = roles.union(edges.select("root", F.lit(0), F.lit(1)))
    role_counts = roles.groupBy("node").agg(
        (F.sum("roots") + F.max("is_root")).alias("roles")
    )
    return role_counts.filter(F.col("roles") > 1)


def _contract_edges(batches: Batches, chunk_size: int) -> Batches:
    """Contract chunks of about `chunk_size` edges into stars, preserving connectivity."""
    for first_batch in batches:
        buffered = [first_batch]
        while (
            sum(map(len, buffered)) < chunk_size
            and (next_batch := next(batches, None)) is not None
        ):
            buffered.append(next_batch)
        endpoints = np.array(
            [column.to_numpy() for column in pa.Table.from_batches(buffered).columns]
        )
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[has_parent], "root": nodes[roots[has_parent]]}
        )
