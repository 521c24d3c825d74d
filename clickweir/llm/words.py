"""64-bit word and shingle hashes for batches of texts. ASCII case is ignored, and null texts have no words."""

import string

import numpy as np
import pyarrow as pa

from clickweir.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    sliding_uint64,
    mix64,
    concat_ranges,
)

SHINGLE_WORDS = 5


def _build_translation_table(separators: str) -> bytes:
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


BY_SPACE = _build_translation_table(string.whitespace)
BY_SPACE_AND_PUNCTUATION = _build_translation_table(
    string.whitespace + string.punctuation
)
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def normalize_texts(
    texts: pa.Array, translation_table: bytes = BY_SPACE
) -> RaggedArray:
    """Return each text's bytes with ASCII letters lowercased and separators replaced by spaces."""
    data, offsets = RaggedArray.of_bytes(texts)
    return RaggedArray(
        np.frombuffer(data.tobytes().translate(translation_table), np.uint8), offsets
    )


def word_bounds(normalized: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in the concatenated texts."""
    in_word = normalized.values != ord(" ")
    is_boundary = np.ones(len(in_word) + 1, bool)
    np.not_equal(in_word[1:], in_word[:-1], out=is_boundary[1:-1])
    is_boundary[normalized.offsets] = True
    return (
        np.flatnonzero(in_word & is_boundary[:-1]),
        np.flatnonzero(in_word & is_boundary[1:]) + 1,
    )


def hash_words(texts: pa.Array, translation_table: bytes = BY_SPACE) -> RaggedArray:
    """Hash each text's words in order. Long words are hashed in full, without truncation."""
    normalized = normalize_texts(texts, translation_table)
    starts, ends = word_bounds(normalized)
    lengths = ends - starts
    chunks = sliding_uint64(normalized.values)
    hashes = mix64(
        (chunks[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )

    long_words = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_tail_chunks)
    offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_chunks = (
        chunks[starts[word_indices] + offsets]
        & _PREFIX_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
    )
    np.add.at(
        hashes,
        word_indices,
        mix64(tail_chunks - offsets.view(np.uint64) * GOLDEN_GAMMA),
    )
    return RaggedArray(hashes, np.searchsorted(starts, normalized.offsets))


def hash_shingles(
    texts: pa.Array, width: int = SHINGLE_WORDS, translation_table: bytes = BY_SPACE
) -> RaggedArray:
    """Hash each text's `width`-word shingles in order. A shorter text with at least one word yields one shingle."""
    words = hash_words(texts, translation_table)
    sizes, starts = words.sizes, words.offsets[:-1]
    rolling_hashes = words.values.copy()
    short_shingles = []
    for n_words in range(1, width):
        short_starts = starts[sizes == n_words]
        short_shingles.append((short_starts, rolling_hashes[short_starts]))
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes[:-n_words] += words.values[n_words:]
    for positions, hashes in short_shingles:
        rolling_hashes[positions] = hashes
    counts = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
    return RaggedArray.of_sizes(
        mix64(rolling_hashes[concat_ranges(starts, counts)]), counts
    )
