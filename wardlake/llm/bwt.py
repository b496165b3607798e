"""Find repeated fixed-length substrings using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is built as in Beller, Gog, Ohlebusch and
Schnattinger, "Computing the longest common prefix array based on the Burrows-Wheeler transform"
(2013): suffix array intervals are extended backwards by one symbol, breadth first, so LCP values
are produced in increasing order. The search stops at the requested substring length.
"""

from __future__ import annotations

import numpy as np

from wardlake.llm.batches import concat_ranges

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_TEXT_BYTES = (1 << _POSITION_BITS) - 1


def compute_repeat_weights(
    text: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """For each position, sum the weights of all occurrences of its `length`-byte substring."""
    if len(text) > MAX_TEXT_BYTES:
        raise ValueError(f"cannot index {len(text)} bytes at once")
    byte_to_symbol = np.cumsum(np.bincount(text, minlength=256) > 0).astype(np.uint16)
    symbols = np.append(byte_to_symbol[text], np.uint16(0))
    suffix_array = build_suffix_array(symbols, length)
    lcp = build_lcp_array(symbols[suffix_array - 1], length)

    substring_ids = np.cumsum(lcp < length)
    totals = np.empty(len(symbols))
    totals[suffix_array] = np.bincount(
        substring_ids, np.append(weights, 0)[suffix_array]
    )[substring_ids]
    return totals[:-1]


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first `depth` symbols.

    This is sufficient for backward search of patterns up to that length. `symbols` must end with
    a unique 0 sentinel.
    """
    n = len(symbols)
    symbol_bits = max(1, int(symbols.max()).bit_length())
    prefix_length = 2 * _POSITION_BITS // symbol_bits
    padded = np.append(symbols, np.zeros(prefix_length, symbols.dtype))
    keys = np.zeros(n, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + n]

    rows = starts = np.arange(n)
    suffix_array = np.empty(n, np.int64)
    ranks = np.empty(n, np.int32)
    while len(rows):
        keys <<= _POSITION_BITS
        keys |= starts
        keys.sort()
        suffix_array[rows] = starts = keys & MAX_TEXT_BYTES
        if prefix_length >= depth:
            break
        keys >>= _POSITION_BITS
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[starts] = group_ranks = np.maximum.accumulate(rows * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows = rows[tied]
        starts = starts[tied]
        keys = group_ranks[tied]
        keys <<= _POSITION_BITS
        keys |= ranks[prefix_length:][starts]
        prefix_length *= 2
    return suffix_array


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the common prefix length of each suffix and its predecessor, capped at `max_lcp`."""
    search = _BackwardSearch(bwt)
    lcp = np.full(len(bwt) + 1, max_lcp, np.int32)
    lcp[[0, -1]] = 0
    left, right = np.array([0]), np.array([len(bwt)])
    for prefix_length in range(max_lcp):
        left, right = search.extend(left, right)
        # Prune intervals whose right boundary was visited: they only lead to visited boundaries.
        unvisited = np.flatnonzero(lcp[right] == max_lcp)
        if not len(unvisited):
            break
        left, right = left[unvisited], right[unvisited]
        lcp[right] = prefix_length
    return lcp[:-1]


class _BackwardSearch:
    """A run-length encoded BWT that links each run to the previous and next run of its symbol."""

    def __init__(self, bwt: np.ndarray):
        is_run_start = np.concatenate([[True], bwt[1:] != bwt[:-1]])
        self.run_of = np.cumsum(is_run_start, dtype=np.int32) - 1
        self.edges = np.append(np.flatnonzero(is_run_start), len(bwt)).astype(np.int32)
        symbols = bwt[self.edges[:-1]]
        order = np.argsort(symbols, kind="stable")
        run_lengths = np.diff(self.edges)[order]
        # Row offset that the last-to-first (LF) mapping applies to each run.
        self.shift = np.empty(len(order), np.int32)
        self.shift[order] = np.cumsum(run_lengths) - run_lengths - self.edges[order]

        same_symbol = np.flatnonzero(symbols[order[1:]] == symbols[order[:-1]])
        self.earlier = np.full(len(order), -1, np.int32)
        self.later = np.full(len(order), len(order), np.int32)
        self.earlier[order[same_symbol + 1]], self.later[order[same_symbol]] = (
            order[same_symbol],
            order[same_symbol + 1],
        )

    def extend(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all one-symbol left extensions of the given disjoint suffix array intervals."""
        first_run, last_run = self.run_of[left], self.run_of[right - 1]
        run_counts = last_run - first_run + 1
        runs = concat_ranges(first_run, run_counts)
        left, right, first_run, last_run = (
            np.repeat(v, run_counts) for v in (left, right, first_run, last_run)
        )
        shift = self.shift[runs]
        starts = (np.maximum(self.edges[runs], left) + shift)[
            self.earlier[runs] < first_run
        ]
        stops = (np.minimum(self.edges[1:][runs], right) + shift)[
            self.later[runs] > last_run
        ]
        return np.sort(starts), np.sort(stops)
