"""Connected components of a graph with string node IDs.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which never add edges and shorten long chains geometrically. Between
shuffles, each task also contracts the edges in its partition, which eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.hot_keys import with_group_value
from wardlake.operators.projection import alias_columns
from wardlake.sources.scratch import materialize

_EDGES_SCHEMA = "node string, root string"


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots get no row.

    `edges_df` must have two non-null string columns. Edges are treated as undirected.
    """
    edges_df = _contract_within_partitions(edges_df.toDF("node", "root"))
    while not _has_converged(edges_df):
        edges_df = _contract_within_partitions(
            _small_star(_contract_within_partitions(_large_star(edges_df)))
        )
    return edges_df


def _has_converged(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root points to another node."""
    roles_df = edges_df.select(
        "node", *alias_columns(roots=F.lit(1), is_root=F.lit(0))
    ).union(edges_df.select("root", F.lit(0), F.lit(1)))
    role_counts_df = roles_df.groupBy("node").agg(
        (F.sum("roots") + F.max("is_root")).alias("roles")
    )
    return role_counts_df.filter(F.col("roles") > 1).isEmpty()


def _with_min_root(edges_df: DataFrame) -> DataFrame:
    return with_group_value(
        edges_df, "node", "root", "least", F.min, F.least("node", "root")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = _with_min_root(edges_df.union(edges_df.select("root", "node")))
    return neighbours_df.filter(F.col("root") > F.col("node")).select("root", "least")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return _with_min_root(edges_df).select(source_node, "least")


def _contract_within_partitions(edges_df: DataFrame) -> DataFrame:
    distinct_df = (
        edges_df.toDF("node", "root").filter(F.col("node") != F.col("root")).distinct()
    )
    return materialize(distinct_df.mapInArrow(_contract_edges, _EDGES_SCHEMA))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch of edges with star graphs that preserve its connected components."""
    for batch in batches:
        node_ids = pc.unique(pa.concat_arrays(batch.columns)).sort()
        src, dst = (
            pc.index_in(endpoints, node_ids).to_numpy() for endpoints in batch.columns
        )
        root = np.arange(len(node_ids))
        while (root[src] != root[dst]).any():
            endpoints = np.sort([root[src], root[dst]], axis=0)
            np.minimum.at(root, endpoints[1], endpoints[0])
            while (root != root[root]).any():
                root = root[root]
        non_roots = np.flatnonzero(root != np.arange(len(node_ids)))
        yield pa.record_batch(
            {"node": node_ids.take(non_roots), "root": node_ids.take(root[non_roots])}
        )
