"""Near-duplicate detection using MinHash (Broder, 1997) with LSH banding.

1. Compute each document's MinHash signature from its shingles, using many universal hash
   functions. Documents with identical shingle sets collapse into one node.
2. Bucket the nodes that match on a whole band. There are spare bands, so each node drops its
   largest buckets, which come from boilerplate. Within the remaining buckets, nodes with
   sufficiently similar signatures are merged into candidate clusters.
3. Within each candidate cluster, verify edges by exact Jaccard similarity of the shingle sets.
4. Compute connected components with alternating large-star and small-star steps.

Texts are compared only in step 3, and no step materialises all pairs in a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.batches import to_list_array, map_slices, lengths_to_offsets
from wardlake.llm.documents import (
    DOC_KEY_TYPE,
    broadcast_if_small,
    doc_key,
    filter_documents,
    store_compactly,
    text_or_empty,
)
from wardlake.llm.groups import (
    Comparison,
    components_within_groups,
    estimate_member_bytes,
)
from wardlake.llm.words import (
    chain_hashes,
    hash_shingles,
    build_shingle_set,
    split_on_whitespace,
    generate_hash_multipliers,
)
from wardlake.operators.hot_keys import with_group_value
from wardlake.operators.projection import alias_columns
from wardlake.sources.scratch import materialize

_SIGNATURE_SCHEMA = f"""
    doc {DOC_KEY_TYPE}, n_bytes long, n_shingles long, set_digest binary, signature binary,
    bands array<long>"""


@dataclass(frozen=True)
class MinHash:
    """MinHash settings. Near-duplicates have a Jaccard similarity of at least `percent`%.

    The band size and signature threshold each have a false negative rate of at most `miss_chance`
    at that similarity. `block_bytes` bounds the work per task and never affects the result.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes: int = 384
    spare_bands: int = 6
    miss_chance: float = 1e-6
    block_bytes: int = 256 << 10

    @property
    def band_rows(self) -> int:
        """The largest band size at which near-duplicates share more than `spare_bands` bands."""
        for rows in range(self.hashes, 0, -1):
            if (
                self._assured(self.hashes // rows, (self.percent / 100) ** rows)
                > self.spare_bands
            ):
                return rows
        raise ValueError(
            f"{self.hashes} hashes are too few for a similarity of {self.percent}%"
        )

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature values for a candidate pair."""
        return self._assured(self.hashes, self.percent / 100)

    def _assured(self, n: int, p: float) -> int:
        """Return the largest k with P(X < k) <= `miss_chance`, where X ~ Binomial(n, p)."""
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(prob <= self.miss_chance for prob in cdf)


def find_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the component's minimum id) and kept for each row.

    Texts are ASCII-lowercased, split on ASCII whitespace and never truncated. A text shorter than
    a shingle forms one shingle. Null, empty and blank texts have none and match nothing. A row is
    kept if its id equals the component id, so duplicate rows get the same result. A component id
    is null only if all its ids are null. Empty input returns no rows.
    """
    component_id = F.col("leader.doc.doc_id")
    return _with_representatives(docs, settings).select(
        "doc.doc_id",
        "n_shingles",
        *alias_columns(
            component_id=component_id, kept=component_id.eqNullSafe(F.col("doc.doc_id"))
        ),
    )


def drop_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row with the minimum id per component, preserving all columns."""
    is_representative = F.col("row") == F.col("leader.row")
    return filter_documents(
        docs,
        _with_representatives(docs, settings).select(
            "doc", is_representative.alias("kept")
        ),
    )


def _with_representatives(docs: DataFrame, settings: MinHash) -> DataFrame:
    texts = docs.select(doc_key(), text_or_empty())
    signatures = map_slices(texts, _make_signature_fn(settings), _SIGNATURE_SCHEMA)
    # Materialise the row ids so they stay stable across task retries.
    rows = materialize(signatures.withColumn("row", F.monotonically_increasing_id()))
    store = partial(store_compactly, documents=rows.count())
    first_row = F.min(
        F.struct(F.col("row").alias("node"), "doc", "n_bytes", "signature", "bands")
    )
    nodes = store(
        rows.filter(F.col("n_shingles") > 0)
        .groupBy("set_digest")
        .agg(first_row.alias("first"))
        .select("set_digest", "first.*")
    )

    find_components = partial(
        components_within_groups, block_bytes=settings.block_bytes, store=store
    )
    buckets = _find_shared_buckets(nodes, settings, store)
    clusters = find_components(
        buckets, _make_signature_comparison(settings.least_agreement)
    )
    cluster_nodes = clusters.join(nodes, "node").select(
        "doc", "node", "root", "n_bytes"
    )
    size = estimate_member_bytes(F.col("n_bytes"), settings.block_bytes)
    candidates = store(
        with_group_value(cluster_nodes, "root", "node", "group_bytes", F.sum, size)
    )
    members = texts.join(
        broadcast_if_small(candidates, candidates.count()), "doc"
    ).select(
        "node",
        "group_bytes",
        *alias_columns(group=F.col("root"), payload=F.col("text").cast("binary")),
    )
    roots = find_components(members, _make_jaccard_comparison(settings))

    digest_roots = store(roots.join(nodes, "node").select("set_digest", "root"))
    assignments = rows.join(digest_roots, "set_digest", "left").select(
        "doc", "row", "n_shingles", _component_key().alias("component")
    )
    sort_key = F.struct(F.isnull("doc.doc_id").alias("anonymous"), "doc", "row")
    return with_group_value(
        store(assignments), "component", "row", "leader", F.min, sort_key
    )


def _component_key() -> Column:
    """Key matched shingle sets by root, unmatched sets by digest and empty sets by row id."""
    return F.struct(
        "root",
        F.when(F.isnull("root"), F.col("set_digest")).alias("set_digest"),
        F.when(F.col("n_shingles") == 0, F.col("row")).alias("row"),
    )


def _make_signature_fn(settings: MinHash) -> Callable[[pa.RecordBatch], list]:
    multipliers = generate_hash_multipliers(settings.hashes)
    band_rows = settings.band_rows
    n_bands = settings.hashes // band_rows

    def compute_signatures(batch: pa.RecordBatch) -> list:
        words = split_on_whitespace(pc.ascii_lower(batch["text"]))
        hashes, offsets = hash_shingles(words, settings.shingle_words)
        non_empty = np.flatnonzero(np.diff(offsets))
        minhashes = np.zeros((settings.hashes, len(batch)), np.uint64)
        permuted = np.empty_like(hashes)
        for hash_idx, multiplier in enumerate(multipliers):
            np.multiply(hashes, multiplier, out=permuted)
            minhashes[hash_idx, non_empty] = np.minimum.reduceat(
                permuted, offsets[non_empty]
            )

        band_keys = minhashes[:n_bands]
        for row in range(1, band_rows):
            band_keys = chain_hashes(
                band_keys, minhashes[row * n_bands : (row + 1) * n_bands]
            )
        # One byte per MinHash value suffices: collisions can only add false positive candidates.
        signatures = (minhashes.T >> np.uint64(24)).astype(np.uint8)
        sets = [
            _deduplicate_sorted(hashes[start:stop])
            for start, stop in zip(offsets, offsets[1:])
        ]
        return [
            batch["doc"],
            pc.binary_length(batch["text"]),
            [len(shingles) for shingles in sets],
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            [signature.tobytes() for signature in signatures],
            to_list_array(
                np.arange(len(batch) + 1) * n_bands, band_keys.T.ravel().view(np.int64)
            ),
        ]

    return compute_signatures


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _find_shared_buckets(
    nodes: DataFrame, settings: MinHash, store: Callable
) -> DataFrame:
    """Return each node and its signature per shared bucket, except its `spare_bands` largest.

    Two nodes with more than `spare_bands` buckets in common both remain in the smallest of them.
    """
    entries = nodes.select("node", F.explode("bands").alias("group"))
    shared_buckets = store(entries.groupBy("group").count().filter(F.col("count") > 1))
    by_size = F.sort_array(F.collect_list(F.struct("count", "group")))
    per_node = (
        entries.join(shared_buckets, "group")
        .groupBy("node")
        .agg(by_size.alias("buckets"))
    )
    n_retained = F.size("buckets") - settings.spare_bands
    size = F.col("count") * estimate_member_bytes(
        F.lit(settings.hashes), settings.block_bytes
    )
    return (
        per_node.filter(n_retained > 0)
        .join(nodes, "node")
        .select("node", "signature", F.inline(F.slice("buckets", 1, n_retained)))
        .select(
            "node",
            "group",
            *alias_columns(group_bytes=size, payload=F.col("signature")),
        )
    )


def _make_signature_comparison(min_matches: int) -> Comparison:
    def build_matcher(payloads: Sequence[bytes]) -> Callable[[int], np.ndarray]:
        signatures = np.frombuffer(b"".join(payloads), np.uint8).reshape(
            len(payloads), -1
        )
        return (
            lambda i: (signatures[i + 1 :] == signatures[i]).sum(axis=1) >= min_matches
        )

    return build_matcher


def _make_jaccard_comparison(settings: MinHash) -> Comparison:
    def build_matcher(texts: Sequence[bytes]) -> Callable[[int], np.ndarray]:
        shingle_ids: dict[tuple, int] = {}
        sets = []
        for text in texts:
            shingles = build_shingle_set(text.lower().split(), settings.shingle_words)
            sets.append(
                np.array(
                    [shingle_ids.setdefault(s, len(shingle_ids)) for s in shingles]
                )
            )
        sizes = np.array([len(shingles) for shingles in sets])
        flat_ids = np.concatenate(sets)
        offsets = lengths_to_offsets(sizes)[:-1]

        def match_subsequent(i: int) -> np.ndarray:
            in_set = np.zeros(len(shingle_ids), bool)
            in_set[sets[i]] = True
            starts = offsets[i + 1 :]
            intersection = np.add.reduceat(
                in_set[flat_ids[starts[0] :]], starts - starts[0], dtype=np.int64
            )
            return 100 * intersection >= settings.percent * (
                sizes[i] + sizes[i + 1 :] - intersection
            )

        return match_subsequent

    return build_matcher
