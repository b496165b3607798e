"""Find connected components of similar members within groups without materializing all pairs.

Each task processes a *tile*, a bounded subset of one group, and emits only its spanning forest. A
small group fits in one tile. A large group is first hash-partitioned into blocks with two
independent salts, which connects most similar members. Its largest component then needs no more
internal comparisons, so only the remaining members are compared against all blocks. Connectivity
is exact, and a group of near-duplicates takes linear time. A large group of mostly *unconnected*
members still takes quadratic time, distributed evenly across tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.batches import map_row_stream
from wardlake.llm.documents import broadcast_if_small
from wardlake.llm.stars import star_components
from wardlake.operators.projection import alias_columns
from wardlake.sources.scratch import materialize

# Takes a tile's payloads and returns a function mapping `i` to a mask of later members matching it.
Comparison = Callable[[Sequence[bytes]], Callable[[int], np.ndarray]]

_MEMBER_OVERHEAD_BYTES = 64


def estimate_member_bytes(payload_bytes: Column, block_bytes: int) -> Column:
    """Estimate a member's size, capped at half a block so huge members don't cause empty blocks."""
    return F.least(payload_bytes + _MEMBER_OVERHEAD_BYTES, F.lit(block_bytes // 2))


def components_within_groups(
    members: DataFrame,
    comparison: Comparison,
    block_bytes: int,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Return (node, root) for each connected node in `members` (group, node, payload).

    Group and node ids are longs, and a node may belong to multiple groups. Each member must also
    have `group_bytes`, at least the sum of `estimate_member_bytes` over its group. Root nodes are
    included in the output. `store` materializes intermediate DataFrames.
    """
    members = store(
        members.withColumn(
            "size", estimate_member_bytes(F.length("payload"), block_bytes)
        )
    )
    num_blocks = _block_count(F.col("group_bytes"), block_bytes)
    salts = F.sequence(F.lit(0), (num_blocks > 1).cast("int"))
    block_id = F.pmod(F.xxhash64("group", "node", "first"), num_blocks)
    initial_tiles = members.withColumn("first", F.explode(salts))
    initial_tiles = initial_tiles.withColumns(
        {"second": block_id, "root": F.col("node")}
    )
    roots = star_components(store(_build_spanning_forests(initial_tiles, comparison)))
    if (large_group_members := members.filter(num_blocks > 1)).isEmpty():
        return roots

    labelled_members = large_group_members.join(roots, "node", "left")
    labelled_members = store(
        labelled_members.withColumn("root", F.coalesce("root", "node"))
    )
    layout = store(_layout(labelled_members, block_bytes))
    if not (num_unresolved := layout.count()):
        return roots
    remaining_tiles = _build_remaining_tiles(
        labelled_members.join(broadcast_if_small(layout, num_unresolved), "group")
    )
    new_edges = store(_build_spanning_forests(remaining_tiles, comparison))
    return star_components(roots.union(new_edges)) if new_edges.count() else roots


def _block_count(total_bytes: Column, block_bytes: int) -> Column:
    return F.ceil(total_bytes / block_bytes)


def _layout(labelled_members: DataFrame, block_bytes: int) -> DataFrame:
    """Compute the block layout of each group that has more than one component.

    `core` is the root of the largest component. `core_blocks` and `stray_blocks` are the block
    counts for members inside and outside that component.
    """
    component_sizes = labelled_members.groupBy("group", "root").agg(
        F.sum("size").alias("part_bytes")
    )
    core_bytes = F.max("part_bytes")
    layout = component_sizes.groupBy("group").agg(
        *alias_columns(
            core=F.max(F.struct("part_bytes", "root"))["root"],
            core_blocks=_block_count(core_bytes, block_bytes),
            stray_blocks=_block_count(F.sum("part_bytes") - core_bytes, block_bytes),
        )
    )
    return layout.filter(F.col("stray_blocks") > 0)


def _build_remaining_tiles(labelled_members: DataFrame) -> DataFrame:
    """Pair each block outside the largest component with every other block in its group."""
    non_core_blocks = F.col("stray_blocks")
    core_blocks = F.col("core_blocks")
    node_hash = F.xxhash64("node")
    in_core = F.col("root") == F.col("core")
    block_id = F.when(
        in_core, non_core_blocks + F.pmod(node_hash, core_blocks)
    ).otherwise(F.pmod(node_hash, non_core_blocks))
    partner_ids = F.sequence(
        F.lit(0), non_core_blocks + F.when(in_core, 0).otherwise(core_blocks) - 1
    )
    paired = labelled_members.select(
        "*", block_id.alias("block"), F.explode(partner_ids).alias("partner")
    )
    return paired.filter(F.col("block") != F.col("partner")).withColumns(
        {"first": F.least("block", "partner"), "second": F.greatest("block", "partner")}
    )


def _build_spanning_forests(tiles: DataFrame, comparison: Comparison) -> DataFrame:
    """Return spanning edges between current roots in each tile, keyed by (group, first, second)."""

    def iter_partition_edges(rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        for _, tile in groupby(rows, itemgetter(0, 1, 2)):
            *_, roots, payloads = zip(*tile)
            if len(set(roots)) > 1:
                yield from _iter_spanning_edges(np.array(roots), comparison(payloads))

    tile_keys = ["group", "first", "second"]
    # Sort deterministically so a retried task produces the same forest.
    sorted_tiles = tiles.repartition(*tile_keys).sortWithinPartitions(
        *tile_keys, "node"
    )
    sorted_tiles = sorted_tiles.select(*tile_keys, "root", "payload")
    return map_row_stream(
        sorted_tiles, iter_partition_edges, "node long, root long"
    ).distinct()


def _iter_spanning_edges(
    roots: np.ndarray, match_later_members: Callable[[int], np.ndarray]
) -> Iterator[tuple[int, int]]:
    for i in range(len(roots) - 1):
        root, later_roots = int(roots[i]), roots[i + 1 :]
        in_other_component = later_roots != root
        if in_other_component.any():
            for other_root in set(
                later_roots[in_other_component & match_later_members(i)].tolist()
            ):
                roots[roots == other_root] = root
                yield max(root, other_root), min(root, other_root)
