"""Tests that the streaming transducer matches the tokenizers library for any input chunking."""

import random
import sys
import unicodedata
from array import array

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    sha256,
    table,
)
from tests.support import assert_same_rows, read_rows, values
from wardlake.llm import bpe
from wardlake.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    bpe_round_trip,
    get_tokenizer_path,
)
from wardlake.llm.transducer import Decoder, Encoder, MergeList, compute_lookahead

FRAGMENTS = [
    *"aesrlvt'' \n\t1.!é中😀 ",
    "  ",
    "the",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
    "ab" * 9,
]


@pytest.fixture(scope="module")
def merges():
    return MergeList.load(get_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(merges):
    return Encoder(merges)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_in_chunks(encoder, text, chunk_size):
    chunks = [
        encoder.feed(text[i : i + chunk_size]) for i in range(0, len(text), chunk_size)
    ]
    return array("i", b"".join([*chunks, encoder.feed("", final=True)])).tolist()


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join), st.integers(1, 20)
)
def test_encoding_is_independent_of_chunk_boundaries(
    encoder, library, text, chunk_size
):
    assert encode_in_chunks(encoder, text, chunk_size) == encode_with_reference(
        library, text
    )


def test_unicode_character_classes_match_reference(encoder, library):
    characters = map(chr, range(sys.maxunicode))
    assigned = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    ]
    text = "".join(f"{c}'s {c}1" for c in assigned[:14_000] + assigned[14_000::23])
    assert encode_in_chunks(encoder, text, 999) == encode_with_reference(library, text)


@pytest.mark.parametrize("alphabet", ["a", "theinrs", "0123", "=-_", " \n", "ÃÂ"])
def test_long_pretoken_uses_constant_memory(merges, encoder, library, alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=20_000))
    output = b""
    max_token_len = max(map(len, merges.spellings.values()))
    for i in range(0, len(text), 100):
        output += encoder.feed(text[i : i + 100])
        assert (
            len(encoder.window) <= merges.lookahead + max_token_len
            and len(encoder.undecided) < 20
        )
    assert array(
        "i", output + encoder.feed("", final=True)
    ).tolist() == encode_with_reference(library, text)
    assert array("i", encoder.feed(text, final=True)).tolist() == encode_with_reference(
        library, text
    )


def test_lookahead_covers_chained_merge_rules():
    vocab = dict(enumerate([b"a", b"b", b"c", b"d", b"cd", b"bc", b"ab"]))
    chained_rules = [(2, 3, 4), (1, 2, 5), (0, 1, 6)]
    assert compute_lookahead(vocab, chained_rules) == 3
    assert compute_lookahead(vocab, chained_rules[::-1]) == 1
    with pytest.raises(ValueError, match="later rule"):
        compute_lookahead(vocab | {7: b"abc"}, [(6, 2, 7), (0, 1, 6)])


@pytest.mark.parametrize("seed", range(20))
def test_bounded_lookahead_matches_unbounded_encoding(seed):
    rng = random.Random(seed)
    vocab = {0: b"a", 1: b"b", 2: b"c"}
    rules = []
    while len(rules) < 8:
        left, right = rng.choices(list(vocab), k=2)
        if vocab[left] + vocab[right] not in vocab.values():
            rules.append((left, right, len(vocab)))
            vocab[len(vocab)] = vocab[left] + vocab[right]
    lookahead = compute_lookahead(vocab, rules)
    bounded, unbounded = (
        Encoder(MergeList(vocab, rules, {}, n)) for n in (lookahead, 10**6)
    )
    text = b"".join(rng.choices(list(vocab.values()), k=300)).decode()
    assert encode_in_chunks(bounded, text, 1) == encode_in_chunks(
        unbounded, text, len(text)
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 255) | st.integers(0, 50_300), max_size=30))
def test_incremental_decoding_matches_reference(merges, library, ids):
    decoder = Decoder(merges)
    text = "".join(decoder.feed([token]) for token in ids) + decoder.feed(
        [], final=True
    )
    assert text == library.decode(ids, skip_special_tokens=False)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        MergeList.load(get_tokenizer_path(WORD_TOKENIZER))


def test_edge_case_rows_round_trip(spark, merges, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (9, generate_text(100_000, 1)),
    ]
    decoded = bpe.decode(bpe.encode(make_documents(spark, rows), merges), merges)
    assert_same_rows(
        values(decoded),
        [(n, encode_with_reference(library, text), text or "") for n, text in rows],
    )
    assert bpe.encode(make_documents(spark, []), merges).isEmpty()
    invalid_ids = table(
        spark, [(1, None), (2, [64, None, 99_999])], "doc_id long, token_ids array<int>"
    )
    assert values(bpe.decode(invalid_ids, merges), "doc_id", "text") == [
        (1, ""),
        (2, "a"),
    ]


def test_query_returns_token_id_and_text_digests(spark, tiny_extract, library):
    expected = []
    for row in read_rows(tiny_extract, "documents"):
        ids = encode_with_reference(library, row["text"])
        digests = sha256(",".join(map(str, ids))), sha256(row["text"])
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(values(bpe_round_trip(spark, tiny_extract)), expected)
