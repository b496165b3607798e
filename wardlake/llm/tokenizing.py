"""Batch text encoding with the `tokenizers` library."""

from __future__ import annotations

import json
import re
import string
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardlake.llm.batches import to_list_array, get_string_buffers, unpack_ids
from wardlake.llm.words import split_on_whitespace

# Pre-tokenizer pattern in word-level BPE files: matches words, single digits and runs of symbols.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_LATIN_LETTERS_END = 0x250
_PUNCTUATION_BYTES = string.punctuation.encode()
_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHED_WORD_LENGTH = 32


def create_batch_encoder(tokenizer_json: str) -> TextEncoder | WordEncoder:
    """Create the fastest encoder that matches the library's ids, without adding special tokens."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    is_word_level = _encodes_word_by_word(json.loads(tokenizer_json))
    return WordEncoder(tokenizer) if is_word_level else TextEncoder(tokenizer)


def _encodes_word_by_word(config: dict) -> bool:
    """Return whether the tokenizer drops whitespace and encodes each word independently."""
    supported_normalizers = [
        {"type": "NFC"},
        {"type": "Lowercase"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    ]
    word_pre_tokenizer = {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    normalizer = config["normalizer"] or {"normalizers": []}
    return (
        all(
            step in supported_normalizers
            for step in normalizer.get("normalizers", [normalizer])
        )
        and (config["pre_tokenizer"] or {}).get("pretokenizers", [])[:1]
        == [word_pre_tokenizer]
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )


class TextEncoder:
    """Encodes each text with a single call to the library tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return unpack_ids([self._ids(text) for text in texts.to_pylist()])

    def _ids(self, text: str) -> bytes:
        return array(
            "i", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()


class WordEncoder(TextEncoder):
    """Encodes each distinct word once, which is several times faster than `TextEncoder`.

    The library spends most of its time normalising and pre-tokenising. These steps are precomputed
    for each Latin letter, so runs of Latin letters are passed directly to the BPE model.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._tokenize = tokenizer.model.tokenize
        self._memo: dict[str, bytes] = {}
        self._prepared: dict[int, str] = {}
        normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        for letter in filter(str.isalpha, map(chr, range(_LATIN_LETTERS_END))):
            pieces = tokenizer.pre_tokenizer.pre_tokenize_str(normalise(f"a{letter}a"))
            if len(pieces) == 1 and (match := re.fullmatch("a(.+)a", pieces[0][0])):
                self._prepared[ord(letter)] = match[1]
        self._letters = "".join(map(chr, self._prepared))
        self._ignores_case = normalise("A") == "a"

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = split_on_whitespace(texts)
        dict_encoded = words.values.dictionary_encode()
        prefixes, suffixes = self._split(dict_encoded.dictionary)
        prefixes = pc.ascii_lower(prefixes) if self._ignores_case else prefixes
        packed_ids = pc.binary_join_element_wise(
            self._each_once(prefixes, self._ids_of_letters),
            self._each_once(suffixes, self._ids),
            b"",
        )
        offsets, data = get_string_buffers(packed_ids.take(dict_encoded.indices))
        return to_list_array(
            offsets[words.offsets] // 4, data[: offsets[-1]].view(np.int32)
        )

    def _split(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Split each word into a prefix of Latin letters and the remaining suffix.

        The prefix is empty unless the letters end the word or are followed by ASCII punctuation.
        """
        offsets, data = get_string_buffers(words)
        prefix_ends = (
            offsets[1:]
            - pc.binary_length(pc.utf8_ltrim(words, self._letters)).to_numpy()
        )
        can_split = (prefix_ends == offsets[1:]) | np.isin(
            data.take(prefix_ends, mode="clip"), list(_PUNCTUATION_BYTES)
        )
        part_offsets = np.repeat(offsets, 2)[:-1]
        part_offsets[1::2][can_split] = prefix_ends[can_split]
        parts = pa.StringArray.from_buffers(
            len(part_offsets) - 1, *map(pa.py_buffer, (part_offsets, data))
        )
        return tuple(parts.take(np.arange(start, len(parts), 2)) for start in (0, 1))

    def _each_once(
        self, parts: pa.Array, encode_fn: Callable[[str], bytes]
    ) -> pa.Array:
        dict_encoded = parts.dictionary_encode()
        cache = self._memo
        packed_ids = []
        for part in dict_encoded.dictionary.to_numpy(zero_copy_only=False):
            if (ids := cache.get(part)) is None:
                ids = encode_fn(part)
                if (
                    len(part) <= _MAX_CACHED_WORD_LENGTH
                    and len(cache) < _MAX_CACHE_ENTRIES
                ):
                    cache[part] = ids
            packed_ids.append(ids)
        return pa.array(packed_ids, pa.binary()).take(dict_encoded.indices)

    def _ids_of_letters(self, letters: str) -> bytes:
        tokens = self._tokenize(letters.translate(self._prepared))
        return array("i", [token.id for token in tokens]).tobytes()
