"""Tests for the streaming BPE encoder and decoder, using the `tokenizers` library as the reference."""

import hashlib
import json
import os
import random
from array import array
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickweir.llm.bpe import (
    BytePairTokenizer,
    Decoder,
    Encoder,
    PieceCache,
    Vocabulary,
    compute_required_lookahead,
)
from clickweir.llm.queries import table, token_round_trip
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents

FRAGMENTS = [
    *"abl'sr e1.\n\t<|\xe9\xa0\x1c\x85\u3000\u4e2d\U0001f6d2",
    "  ",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|endof",
]


@pytest.fixture(scope="module")
def vocabulary_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(vocabulary_file) -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary_file))


@pytest.fixture(scope="module")
def vocabulary(vocabulary_file) -> Vocabulary:
    return Vocabulary(json.loads(vocabulary_file.read_bytes()))


def encode_in_chunks(
    vocabulary: Vocabulary, text: str, chunk_size: int
) -> tuple[list[int], int]:
    """Encode `text` in chunks and return the token ids and the encoder's peak buffer size."""
    encoder = Encoder(PieceCache(vocabulary))
    ids = array("i")
    peak_buffer_size = 0
    for start in range(0, len(text), chunk_size):
        ids.frombytes(encoder.feed(text[start : start + chunk_size]))
        peak_buffer_size = max(
            peak_buffer_size, len(encoder.held_text) + len(encoder.held_bytes)
        )
    ids.frombytes(encoder.feed("", final=True))
    return ids.tolist(), peak_buffer_size


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), st.integers(1, 20)
)
def test_token_ids_are_independent_of_chunk_boundaries(vocabulary, library, text, size):
    assert (
        encode_in_chunks(vocabulary, text, size)[0]
        == library.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    "letters",
    ["a", "etaoinshr", "0123456789", "-=", "'", " ", "\n ", "\u4e2d\u6587\xe9"],
)
def test_long_pretoken_streams_in_constant_memory(vocabulary, library, letters):
    rng = random.Random(letters)
    for suffix in ("", "s and", " x", "<|endoftext|>", "'ll"):
        text = (
            "So "
            + "".join(rng.choices(letters, k=rng.randrange(4_000, 4_100)))
            + suffix
        )
        ids, peak_buffer_size = encode_in_chunks(
            vocabulary, text, rng.choice([97, 500, len(text) - len(suffix)])
        )
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert peak_buffer_size < 2 * vocabulary.lookahead


def test_encoding_matches_reference_across_unicode_range(vocabulary, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 61),
    ]
    for start in range(0, len(code_points), 4096):
        text = "".join(
            f"{chr(code_point)}'s " for code_point in code_points[start : start + 4096]
        )
        assert (
            encode_in_chunks(vocabulary, text, 5_000)[0]
            == library.encode(text, add_special_tokens=False).ids
        )


def test_lookahead_covers_backward_merge_chain():
    """Appending one character changes how every preceding pair is merged."""
    merges = [list(pair) for pair in ("ef", "de", "cd", "bc", "ab")]
    assert compute_required_lookahead(merges) == 5
    assert compute_required_lookahead(merges[::-1]) == 1
    with pytest.raises(ValueError, match="before one of its parts"):
        compute_required_lookahead([["ab", "c"], ["a", "b"]])


@pytest.mark.parametrize("seed", range(15))
def test_tokens_before_lookahead_window_are_stable(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 4:
        if "".join(pair := rng.choices(tokens, k=2)) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))

    def tokenize(text: str) -> list[str]:
        delimited = "".join(f"<{letter}>" for letter in text)
        for left, right in merges:
            delimited = delimited.replace(f"<{left}><{right}>", f"<{left}{right}>")
        return delimited[1:-1].split("><")

    lookahead = compute_required_lookahead(merges)
    for text in map("".join, product("ab", repeat=12)):
        stable_tokens = tokenize(text[:9])
        while stable_tokens and len("".join(stable_tokens)) > 9 - lookahead:
            stable_tokens.pop()
        assert tokenize(text)[: len(stable_tokens)] == stable_tokens


def test_incremental_decoding_matches_batch_and_reference(vocabulary, library):
    rng = random.Random(0)
    for _ in range(200):
        ids = [
            rng.choice([rng.randrange(256), rng.randrange(50_257), 50_256, 60_000])
            for _ in range(12)
        ]
        decoder = Decoder(vocabulary.contents)
        text = "".join(
            decoder.feed(np.array([token]), final=n == len(ids))
            for n, token in enumerate(ids, 1)
        )
        assert (
            text
            == decoder.decode(np.array(ids))
            == library.decode(ids, skip_special_tokens=False)
        )


def test_rejects_non_byte_level_tokenizer(vocabulary_file):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(
            json.loads(vocabulary_file.with_name("word_bpe_49k.json").read_bytes())
        )


def test_edge_case_rows_round_trip(spark, library):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a<|endoftext|> b " * 3_000]
    tokenizer = BytePairTokenizer(spark)
    encoded_df = make_documents(spark, [(None, text) for text in texts]).select(
        tokenizer.encode("text").alias("ids")
    )
    expected = [
        (library.encode(text or "", add_special_tokens=False).ids, text or "")
        for text in texts
    ]
    assert_same_rows(encoded_df.select("ids", tokenizer.decode("ids")), expected)
    invalid_ids_df = spark.createDataFrame(
        [(None,), ([None, 64, -5],)], "ids array<int>"
    )
    assert_same_rows(invalid_ids_df.select(tokenizer.decode("ids")), [("",), ("a",)])


def test_token_round_trip_query_matches_reference(spark, shop_data, library):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in collect_rows(
        table(spark, shop_data, "documents").select("doc_id", "text")
    ):
        ids = library.encode(text, add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(",".join(map(str, ids))),
                sha256(library.decode(ids, False)),
            )
        )
    assert_same_rows(token_round_trip(spark, shop_data), expected)
