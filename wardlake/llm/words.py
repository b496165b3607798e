"""Vectorised tokenisation, shingling and hash functions for MinHash."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wardlake.llm.batches import lengths_to_offsets, concat_ranges

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts. The words of text `i` are `values[offsets[i]:offsets[i + 1]]`."""

    values: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each word's source text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def of(self, row: int) -> list[str]:
        words = self.values[self.offsets[row] : self.offsets[row + 1]]
        return words.to_numpy(zero_copy_only=False).tolist()


def split_on_whitespace(texts: pa.Array) -> Words:
    """Tokenise on ASCII whitespace without normalising, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    return Words(
        tokens.filter(is_non_empty),
        lengths_to_offsets(is_non_empty)[token_lists.offsets.to_numpy()],
    )


def extract_normalised_words(texts: pa.Array) -> Words:
    """Extract lowercase alphanumeric tokens, so that matching ignores case and punctuation."""
    return split_on_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )


def build_shingle_set(words: Sequence, size: int) -> set[tuple]:
    """Return the distinct `size`-word shingles. Shorter input gives one, and empty input none."""
    return set(zip(*(words[shift:] for shift in range(min(size, len(words))))))


def hash_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit shingle hashes (see `build_shingle_set`) in order, and per-text offsets."""
    encoded = words.values.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that a short text's shingle does not include words from the next one.
    word_counts = words.counts
    padded_offsets = lengths_to_offsets(word_counts + size)
    padded = np.zeros(padded_offsets[-1] + size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes[
        encoded.indices.to_numpy()
    ]
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(size):
        hashes = mix64(hashes + padded[shift : shift + padded_offsets[-1]])

    shingle_counts = np.maximum(word_counts - size + 1, np.minimum(word_counts, 1))
    return hashes[
        concat_ranges(padded_offsets[:-1], shingle_counts)
    ], lengths_to_offsets(shingle_counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that breaks additive relationships in the input."""
    mixed = values * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    return mixed


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first) + second


def generate_hash_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate odd multipliers `a` for multiply-shift hashing, which ranks by `a * x mod 2**64`."""
    return np.random.default_rng(seed).integers(
        0, 1 << 64, count, np.uint64
    ) | np.uint64(1)
