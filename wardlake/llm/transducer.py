"""Byte-level BPE as a streaming transducer with bounded lookahead.

If every merge rule uses only previously defined tokens, future input can change only a bounded
suffix of the token sequence (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
The encoder buffers that suffix and emits everything before it.
"""

from __future__ import annotations

import codecs
import json
from array import array
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import regex

# Byte-level pre-tokenizer pattern that splits text into pieces. Merges never cross piece boundaries.
PIECE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The pattern's maximum lookahead past a piece; also enough to identify a run's character class.
_PATTERN_CONTEXT = 2
_WINDOW_STEP = 256
_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHED_PIECE_LENGTH = 32
_NO_RULE = 1 << 29

MergeRule = tuple[int, int, int]


@dataclass(frozen=True)
class MergeList:
    """Token bytes by id, merge rules (left, right, merged) in priority order, and special tokens."""

    spellings: dict[int, bytes]
    rules: list[MergeRule]
    specials: dict[str, int]
    lookahead: int

    @classmethod
    def load(cls, path: str) -> MergeList:
        """Load a byte-level BPE `tokenizers` file. Raise ValueError for other tokenizer types."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: (
                token.encode()
                if token in special_tokens
                else bytes(map(char_to_byte.get, token))
            )
            for token, token_id in (vocab | special_tokens).items()
        }
        return cls(
            id_to_bytes, rules, special_tokens, compute_lookahead(id_to_bytes, rules)
        )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [config["normalizer"], pre_tokenizer.get("add_prefix_space")]
    unsupported_options += map(model.get, ("dropout", "ignore_merges"))
    unsupported_options += map(
        model.get, ("continuing_subword_prefix", "end_of_word_suffix")
    )
    for token in config["added_tokens"]:
        unsupported_options += map(token.get, ("single_word", "lstrip", "rstrip"))
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return model["type"] == "BPE" and is_byte_level and not any(unsupported_options)


def _byte_alphabet() -> dict[str, int]:
    """Return the mapping from vocabulary characters to byte values.

    Printable bytes represent themselves; the others use code points starting at U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + n): b for n, b in enumerate(non_printable)
    }


def compute_lookahead(id_to_bytes: dict[int, bytes], rules: Sequence[MergeRule]) -> int:
    """Return the number of bytes that must follow a token before further input cannot change it.

    Instability propagates left by one token per rule. If token `u` might still merge with its right
    neighbour, a later rule's left token is also unstable when its right token is `u` or was built
    by extending `u`. The lookahead is the maximum number of bytes such a chain of rules can span.
    """
    prefix_tokens = {
        token: {token}
        for token, token_bytes in id_to_bytes.items()
        if len(token_bytes) == 1
    }
    lookaheads, used_tokens = defaultdict(int), set()
    for left, right, merged in rules:
        if (
            left not in prefix_tokens
            or right not in prefix_tokens
            or merged in used_tokens
        ):
            raise ValueError(
                "a rule uses a token that a later rule makes; no lookahead suffices"
            )
        right_lookahead = max(lookaheads[token] for token in prefix_tokens[right])
        lookaheads[left] = max(
            lookaheads[left], len(id_to_bytes[left]) + right_lookahead
        )
        prefix_tokens[merged] = (
            prefix_tokens.get(merged, {merged}) | prefix_tokens[left]
        )
        used_tokens.update((left, right))
    return max(lookaheads.values(), default=0)


class Encoder:
    """Incrementally encodes text chunks of any size to token ids packed as native 32-bit integers.

    State is limited to a few pending characters and a window of at most the lookahead plus one
    token, regardless of text or piece length. Short pieces are stored in a bounded cache.
    """

    def __init__(self, merges: MergeList):
        self._merges = merges
        self._ranks_after: list[dict[int, int]] = [
            {} for _ in range(max(merges.spellings) + 1)
        ]
        for rank, (left, right, _) in enumerate(merges.rules):
            self._ranks_after[left][right] = rank
        self._merged = [merged for _, _, merged in merges.rules]
        self._byte_ids = {
            s[0]: token for token, s in merges.spellings.items() if len(s) == 1
        }
        self._pieces = partial(regex.compile(PIECE_PATTERN).findall, concurrent=False)
        longest_first = sorted(merges.specials, key=len, reverse=True)
        special_pattern = "|".join(map(regex.escape, longest_first)) or "(?!)"
        self._split_at_specials = regex.compile(f"({special_pattern})").split
        self._partial_special = max(map(len, merges.specials), default=1) - 1
        self._memo: dict[str, bytes] = {}
        self.undecided = ""
        self.window = b""

    def feed(self, chunk: str, final: bool = False) -> bytes:
        """Encode a chunk and return the newly stable ids. `final` flushes and resets the state."""
        text, output = self.undecided + chunk, []
        # A special token that starts before `safe_end` is complete; a later one may be truncated.
        safe_end = len(text) if final else max(0, len(text) - self._partial_special)
        *parts, tail = self._split_at_specials(text)
        position = 0
        for plain_text, special_token in zip(parts[::2], parts[1::2]):
            if position + len(plain_text) >= safe_end:
                break
            output.append(self._close(self._pieces(plain_text)))
            output.append(array("i", [self._merges.specials[special_token]]).tobytes())
            position += len(plain_text) + len(special_token)

        if final:
            self.undecided = ""
            return b"".join(output) + self._close(self._pieces(tail))
        pieces = self._pieces(text[position:safe_end])
        pending = []
        while pieces and sum(map(len, pending)) < _PATTERN_CONTEXT:
            pending.insert(0, pieces.pop())
        output.append(self._close(pieces))
        if pending and len(pending[0]) > 2 * _PATTERN_CONTEXT:
            output.append(self._extend(pending[0][:-_PATTERN_CONTEXT].encode()))
            pending[0] = pending[0][-_PATTERN_CONTEXT:]
        self.undecided = "".join(pending) + text[max(position, safe_end) :]
        return b"".join(output)

    def _close(self, pieces: list[str]) -> bytes:
        """Encode complete pieces. The first one completes any partial piece in the window."""
        first_ids = self._finish(pieces.pop(0)) if self.window and pieces else b""
        get_cached = self._memo.get
        return first_ids + b"".join(
            [get_cached(piece) or self._learn(piece) for piece in pieces]
        )

    def _learn(self, piece: str) -> bytes:
        ids = self._finish(piece)
        if (
            len(piece) <= _MAX_CACHED_PIECE_LENGTH
            and len(self._memo) < _MAX_CACHE_ENTRIES
        ):
            self._memo[piece] = ids
        return ids

    def _finish(self, suffix: str) -> bytes:
        """Complete the current piece with `suffix` and flush its remaining token ids."""
        data, stable_ids = suffix.encode(), b""
        if len(data) > _WINDOW_STEP:
            data, stable_ids = b"", self._extend(data)
        tokens, self.window = self._merge(self.window + data), b""
        return stable_ids + array("i", tokens).tobytes()

    def _extend(self, data: bytes) -> bytes:
        """Append `data` to the current piece and emit tokens followed by the full lookahead."""
        stable_ids = array("i")
        for start in range(0, len(data), _WINDOW_STEP):
            window = self.window + data[start : start + _WINDOW_STEP]
            consumed = 0
            for token in self._merge(window):
                end = consumed + len(self._merges.spellings[token])
                if end > len(window) - self._merges.lookahead:
                    break
                stable_ids.append(token)
                consumed = end
            self.window = window[consumed:]
        return stable_ids.tobytes()

    def _merge(self, window: bytes) -> list[int]:
        """Apply the highest-priority merge rule, leftmost first, until none applies."""
        pair_ranks = self._ranks_after
        merged_ids = self._merged
        byte_ids = self._byte_ids
        tokens = [byte_ids[byte] for byte in window]
        # Merge rank of each token with its right neighbour; the last token has none.
        ranks = [
            pair_ranks[left].get(right, _NO_RULE) for left, right in pairwise(tokens)
        ]
        ranks.append(_NO_RULE)
        while (rank := min(ranks)) != _NO_RULE:
            index = ranks.index(rank)
            del tokens[index], ranks[index]
            token = tokens[index] = merged_ids[rank]
            if index:
                ranks[index - 1] = pair_ranks[tokens[index - 1]].get(token, _NO_RULE)
            if index + 1 < len(tokens):
                ranks[index] = pair_ranks[token].get(tokens[index + 1], _NO_RULE)
        return tokens


class Decoder:
    """Incrementally decodes token id chunks of any size, buffering at most one incomplete character.

    Invalid UTF-8 is replaced with U+FFFD, and unknown ids are skipped.
    """

    def __init__(self, merges: MergeList):
        self._spellings = merges.spellings
        self._characters = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, ids: Iterable[int], final: bool = False) -> str:
        return self._characters.decode(
            b"".join(filter(None, map(self._spellings.get, ids))), final
        )
