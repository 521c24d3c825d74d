"""Streaming byte-level BPE encoder (a transducer) and decoder (a state machine).

Future input can change earlier tokens only through a chain of merges of increasing rank, each extending one token
further left (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). The longest such chain in the merge
list bounds the lookahead. A token further than that from the end of the input is final and is emitted, so the
encoder uses constant memory even within an arbitrarily long word.
"""

import codecs
import heapq
import json
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from clickweir.llm.arrays import RaggedArray
from clickweir.llm.tasks import prepare_executors

# Pre-tokenization pattern. Merges never cross piece boundaries. L is letters, N digits and S whitespace.
PIECE_PATTERN = (
    " ?[{L}]+|'(?:s|t|re|ve|m|ll|d)| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters and digits added in Unicode 16, which the `tokenizers` library supports but Python 3.13 doesn't.
UNICODE_16 = {
    "L": (
        "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B-1138B "
        "1138E-1138E 11390-113B5 113B7-113B7 113D1-113D1 113D3-113D3 11BC0-11BE0 13460-143FA 16100-1611D "
        "16D40-16D6C 18CFF-18CFF 1E5D0-1E5ED 1E5F0-1E5F0"
    ),
    "N": "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA",
}
# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 and up, in order.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

CHUNK_SIZE = 1 << 14
MAX_CACHED_PIECES = 500_000
MAX_CACHED_PIECE_LENGTH = 32

_NON_BMP_PATTERN = re.compile(r"[\U00010000-\U0010ffff]")


@cache
def _compile_piece_pattern(last_code_point: int) -> re.Pattern:
    categories = "".join(
        unicodedata.category(chr(code_point))[0]
        for code_point in range(last_code_point + 1)
    )
    char_classes = {}
    for category, extra_spans in UNICODE_16.items():
        spans = [
            (match.start(), match.end() - 1)
            for match in re.finditer(f"{category}+", categories)
        ]
        spans += [
            [int(bound, 16) for bound in span.split("-")]
            for span in extra_spans.split()
        ]
        char_classes[category] = "".join(
            f"{chr(first)}-{chr(last)}"
            for first, last in spans
            if last <= last_code_point
        )
    return re.compile(PIECE_PATTERN.format(S=WHITE_SPACE, **char_classes))


class Vocabulary:
    """The tokens and merges of a byte-level BPE file in the format of the `tokenizers` library."""

    def __init__(self, description: dict):
        _require_plain_byte_level(description)
        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
            chr(256 + i): byte for i, byte in enumerate(non_printable)
        }
        token_to_id = description["model"]["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in description["model"]["merges"]
        ]

        self.special_ids = {
            token["content"]: token["id"]
            for token in description.get("added_tokens", [])
        }
        self.byte_ids = [
            token_to_id[char] for char in sorted(char_to_byte, key=char_to_byte.get)
        ]
        self.ranks = {
            (token_to_id[left], token_to_id[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self.merged_ids = [token_to_id[left + right] for left, right in merges]
        self.lookahead = compute_required_lookahead(merges)
        id_to_bytes = {
            i: bytes(map(char_to_byte.get, token))
            for token, i in token_to_id.items()
            if token not in self.special_ids
        }
        id_to_bytes |= {i: token.encode() for token, i in self.special_ids.items()}
        self.contents = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )
        self._basic_pattern = _compile_piece_pattern(0xFFFF)
        self._full_pattern = _compile_piece_pattern(sys.maxunicode)

    def split(self, text: str) -> list[str]:
        """Pre-tokenize text into pieces. BMP-only character classes compile to bitmaps and match much faster."""
        is_bmp = text.isascii() or not _NON_BMP_PATTERN.search(text)
        return (self._basic_pattern if is_bmp else self._full_pattern).findall(text)

    def merge(self, data: bytes) -> list[int]:
        """Apply BPE merges and return the token ids. The lowest-ranked pair merges first, leftmost on ties."""
        tokens = [self.byte_ids[byte] for byte in data]
        get_rank = self.ranks.get
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, zip(tokens, tokens[1:])))
            if rank is not None
        ]
        heapq.heapify(heap)
        successors = list(range(1, len(tokens) + 2))
        predecessors = list(range(-1, len(tokens)))
        tokens.append(None)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = successors[pos]
            if get_rank((tokens[pos], tokens[right_pos])) != rank:
                continue
            token = tokens[pos] = self.merged_ids[rank]
            tokens[right_pos] = None
            next_pos = successors[pos] = successors[right_pos]
            predecessors[next_pos] = pos
            if (rank := get_rank((tokens[predecessors[pos]], token))) is not None:
                heapq.heappush(heap, (rank, predecessors[pos]))
            if (rank := get_rank((token, tokens[next_pos]))) is not None:
                heapq.heappush(heap, (rank, pos))
        return [token for token in tokens if token is not None]


def compute_required_lookahead(merges: list[list[str]]) -> int:
    """Return the number of trailing symbols whose tokenization can still be changed by later input.

    A merge (left, right) across the boundary of the stable prefix makes `left` unstable too. The token there then
    starts with `left`, so only a later merge whose right side starts with `left` can propagate the change further.
    """
    merged_tokens = set()
    for left, right in merges:
        if left + right in merged_tokens or any(
            len(part) > 1 and part not in merged_tokens for part in (left, right)
        ):
            raise ValueError(
                f"The merge of {left!r} and {right!r} repeats a token or comes before one of its parts."
            )
        merged_tokens.add(left + right)
    lookahead_by_prefix: dict[str, int] = {}
    for left, right in reversed(merges):
        lookahead = len(left) + lookahead_by_prefix.get(left, 0)
        for end in range(1, len(right) + 1):
            lookahead_by_prefix[right[:end]] = max(
                lookahead_by_prefix.get(right[:end], 0), lookahead
            )
    return max(lookahead_by_prefix.values(), default=0)


class PieceCache(dict):
    """Cache of packed token ids by piece. Evicts the newer half when full, as frequent pieces tend to appear early."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self.vocabulary.merge(piece.encode())).tobytes()
        if len(self) >= MAX_CACHED_PIECES:
            for _ in range(MAX_CACHED_PIECES // 2):
                self.popitem()
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids


class Encoder:
    """Incrementally encodes text into packed 32-bit token ids. The output is independent of chunk boundaries.

    Buffers the trailing characters whose pre-tokenization may still change and, within a very long piece,
    the preceding bytes whose tokens may still change.
    """

    def __init__(self, piece_cache: PieceCache):
        self._cache = piece_cache
        self._vocabulary = piece_cache.vocabulary
        special_tokens = sorted(self._vocabulary.special_ids, key=len, reverse=True)
        self._find_specials = re.compile(
            "|".join(map(re.escape, special_tokens)) or "(?!)"
        ).finditer
        self._doubtful = len(special_tokens[0]) - 1 if special_tokens else 0
        self.held_text, self.held_bytes = "", b""

    def feed(self, chunk: str, final: bool = False) -> bytes:
        """Consume a chunk and return the ids that can no longer change. A `final` chunk resets the encoder."""
        text = self.held_text + chunk
        consumed = 0
        output = []
        stable_end = len(text) if final else len(text) - self._doubtful
        for match in self._find_specials(text):
            if match.start() >= stable_end:
                break
            output.append(
                self._close(self._vocabulary.split(text[consumed : match.start()]))
            )
            output.append(array("i", [self._vocabulary.special_ids[match[0]]]))
            consumed = match.end()
        stable_end = max(stable_end, consumed)
        pieces = self._vocabulary.split(text[consumed:stable_end])
        if final:
            pending_text = ""
            output.append(self._close(pieces))
        elif pieces and len(pieces[-1]) > self._vocabulary.lookahead + 3:
            # Two characters are enough for the pattern to identify the type of the incomplete piece.
            pending_text = pieces[-1][-2:]
            output += [
                self._close(pieces[:-1]),
                self._advance(pieces[-1][:-2].encode()),
            ]
        else:
            pending_text = "".join(pieces[-2:])
            output.append(self._close(pieces[:-2]))
        self.held_text = pending_text + text[stable_end:]
        return b"".join(output)

    def encode(self, text: str) -> bytes:
        starts = range(0, len(text), CHUNK_SIZE)
        return b"".join(
            self.feed(text[start : start + CHUNK_SIZE], start + CHUNK_SIZE >= len(text))
            for start in starts
        )

    def _close(self, pieces: list[str]) -> bytes:
        if not (self.held_bytes and pieces):
            return b"".join(map(self._cache.__getitem__, pieces))
        remaining_bytes, self.held_bytes = self.held_bytes + pieces[0].encode(), b""
        return array(
            "i", self._vocabulary.merge(remaining_bytes)
        ).tobytes() + self._close(pieces[1:])

    def _advance(self, data: bytes) -> array:
        """Consume more bytes of an incomplete piece and return the tokens outside the lookahead window."""
        data = self.held_bytes + data
        tokens = self._vocabulary.merge(data)
        n_unstable_bytes = 0
        while tokens and n_unstable_bytes < self._vocabulary.lookahead:
            n_unstable_bytes += len(self._vocabulary.contents[tokens.pop()].as_py())
        self.held_bytes = data[len(data) - n_unstable_bytes :]
        return array("i", tokens)


class Decoder:
    """Incrementally decodes token ids into text, buffering at most three bytes of an incomplete UTF-8 sequence.

    Each invalid sequence becomes U+FFFD. Unknown ids are skipped, and special tokens decode to their literal text.
    """

    def __init__(self, contents: pa.Array):
        self._contents = contents
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        token_bytes = self._contents.take(ids[(ids >= 0) & (ids < len(self._contents))])
        return self._utf8.decode(
            bytes(token_bytes.buffers()[2] or b"")[: token_bytes.total_values_length],
            final,
        )

    def decode(self, ids: np.ndarray) -> str:
        starts = range(0, len(ids), CHUNK_SIZE)
        return "".join(
            self.feed(ids[start : start + CHUNK_SIZE], start + CHUNK_SIZE >= len(ids))
            for start in starts
        )


class BytePairTokenizer:
    """Column functions for the vocabulary file at `path`. A relative path is resolved against $TOKENIZER_DIR."""

    def __init__(self, spark: SparkSession, path: str = "byte_bpe_50k.json"):
        vocabulary = Vocabulary(
            json.loads(Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes())
        )
        prepare_executors(spark)
        # Workers reuse broadcast values across tasks, so the piece cache stays warm.
        self._cache = spark.sparkContext.broadcast(PieceCache(vocabulary))
        self._contents = spark.sparkContext.broadcast(vocabulary.contents)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, treating null as empty. Special tokens map to their ids, and none are added."""
        cache_broadcast = self._cache

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(
                partial(_encode_all, Encoder(cache_broadcast.value)), batches
            )

        return F.arrow_udf(encode_batches, "array<int>")(text)

    def encode_checked(self, text: Column | str) -> Column:
        """Return a struct of the token `ids` and `is_lossless`, which is true if they round-trip to the input text."""
        cache_broadcast = self._cache

        def encode_and_verify_batches(
            batches: Iterator[pa.Array],
        ) -> Iterator[pa.Array]:
            encoder = Encoder(cache_broadcast.value)
            decoder = Decoder(cache_broadcast.value.vocabulary.contents)
            for texts in batches:
                ids = _encode_all(encoder, texts)
                is_lossless = pc.equal(_decode_all(decoder, ids), texts.fill_null(""))
                yield pa.StructArray.from_arrays(
                    [ids, is_lossless], ["ids", "is_lossless"]
                )

        return F.arrow_udf(
            encode_and_verify_batches, "ids array<int>, is_lossless boolean"
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids into text. A null array is treated as empty, and null ids are skipped."""
        contents_broadcast = self._contents

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(
                partial(_decode_all, Decoder(contents_broadcast.value)), batches
            )

        return F.arrow_udf(decode_batches, "string")(ids)


def _encode_all(encoder: Encoder, texts: pa.Array) -> pa.ListArray:
    packed_ids = pa.array(
        [encoder.encode(text or "") for text in texts.to_pylist()], pa.large_binary()
    )
    return RaggedArray.of_bytes(packed_ids, np.int32).to_lists()


def _decode_all(decoder: Decoder, lists: pa.ListArray) -> pa.Array:
    ids = RaggedArray.of_sizes(
        lists.flatten().fill_null(-1).to_numpy(),
        lists.value_lengths().fill_null(0).to_numpy(),
    )
    return pa.array(map(decoder.decode, ids.rows()), pa.string())


def _require_plain_byte_level(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer") or {}
    unsupported = [
        description.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    for token in description.get("added_tokens", []):
        unsupported += map(token.get, ("single_word", "lstrip", "rstrip"))
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "Only plain byte-level BPE, without normalizer, affixes or dropout, is supported."
        )
