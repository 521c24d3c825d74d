"""Tests for word hashing, shingle hashing and array helpers against Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickweir.llm.arrays import find_overlaps, sliding_minimum
from clickweir.llm.words import hash_shingles, hash_words
from tests.llm.corpus import make_shingles

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(
    st.lists(st.none() | st.text("aAb\xe9\xc9\x00 \n\xa0", max_size=40), max_size=8),
    st.integers(1, 5),
)
def test_hashes_match_iff_shingles_are_equal(texts, width):
    hashes = hash_shingles(pa.array(["skipped", *texts], pa.string()).slice(1), width)
    expected = [make_shingles(text, width) for text in texts]
    assert hashes.sizes.tolist() == [len(shingles) for shingles in expected]
    pairs = set(
        zip(
            hashes.values.tolist(),
            (shingle for shingles in expected for shingle in shingles),
        )
    )
    assert (
        len(pairs)
        == len({value for value, _ in pairs})
        == len({shingle for _, shingle in pairs})
    )
    assert hashes.distinct().sizes.tolist() == [
        len(set(shingles)) for shingles in expected
    ]


def test_long_word_hash_depends_on_every_byte_and_its_position():
    words = {"x" * n + "y" + "x" * (69 - n) for n in range(70)} | {
        "\0" * n for n in range(1, 40)
    }
    assert len(set(hash_words(pa.array(list(words))).values)) == len(words)


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 9))), st.integers(1, 4))
def test_find_overlaps_returns_maximal_ranges_meeting_min_depth(intervals, min_depth):
    starts, lengths = np.array(intervals, np.int64).reshape(-1, 2).T
    overlaps = list(zip(*find_overlaps(starts, starts + lengths, min_depth)))
    expected_points = [
        point
        for point in range(40)
        if sum(start <= point < start + n for start, n in intervals) >= min_depth
    ]
    assert [
        point for start, end in overlaps for point in range(start, end)
    ] == expected_points
    assert all(end not in expected_points for _, end in overlaps)


@hypothesis_settings
@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_minimum(values, width):
    expected = [min(values[n : n + width]) for n in range(len(values) - width + 1)]
    assert sliding_minimum(np.array(values, np.int64), width).tolist() == expected
