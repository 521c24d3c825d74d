"""Tests for suffix sorting and exact substring deduplication, checked against brute-force substring counts."""

import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest

from clickweir.llm.exact_repeats import remove_exact_repeats
from clickweir.llm.queries import exact_repeats, table
from clickweir.llm.suffix_sort import Suffixes, find_repeat_extents
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, make_unique_words


def brute_force_dedup(rows: list[tuple], min_length: int) -> list[tuple]:
    """Return each row's id, byte count, removed spans and retained bytes."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(data[i : i + min_length])
        for _, data in texts
        for i in range(len(data) - min_length + 1)
    )
    results = []
    for doc_id, data in texts:
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - min_length + 1):
            if counts[hash(data[i : i + min_length])] > 1:
                removed_mask[i : i + min_length] = True
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append(
            (
                doc_id,
                len(data),
                spans,
                np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return results


def assert_removes_repeats(
    spark, rows: list[tuple], min_length: int, **options
) -> None:
    actual = collect_rows(
        remove_exact_repeats(make_documents(spark, rows), min_length, **options)
    )
    actual = [
        (doc_id, size, [list(span) for span in spans], bytes(retained))
        for doc_id, size, spans, retained in actual
    ]
    assert_same_rows(actual, brute_force_dedup(rows, min_length))


@pytest.mark.parametrize("base", [0x9E3779B97F4A7C15, 1, 0])
def test_sorts_suffixes_despite_hash_collisions(base):
    """With base 1 all anagrams collide; with base 0 nearly all strings do."""
    rng = random.Random(base)
    data = bytes(rng.choices(b"\0ab", [1, 8, 2], k=400))
    starts = np.arange(len(data))
    lengths = np.array([rng.randint(0, min(30, len(data) - start)) for start in starts])
    is_bucket_start = np.isin(starts, [0, 1, 3, 6, 150])
    order, lcp = Suffixes(np.frombuffer(data, np.uint8), starts, lengths, base).sort(
        is_bucket_start
    )

    suffixes = [data[start : start + n] for start, n in zip(starts, lengths)]
    buckets = np.cumsum(is_bucket_start)
    assert order.tolist() == sorted(starts, key=lambda i: (buckets[i], suffixes[i]))
    expected_lcp = [
        len(commonprefix([suffixes[a], suffixes[b]]))
        for a, b in zip(np.roll(order, 1), order)
    ]
    assert lcp.tolist() == np.where(is_bucket_start, -1, expected_lcp).tolist()


@pytest.mark.parametrize("base", [0x9E3779B97F4A7C15, 1])
def test_repeat_extents_are_maximal_over_all_anchor_pairs(base):
    data = bytes(random.Random(1).choices(b"ab", [3, 1], k=150))
    values = np.frombuffer(data, np.uint8)
    anchors = np.arange(len(data))
    forward = Suffixes(values, anchors, len(data) - anchors, base)
    backward = Suffixes(values[::-1], len(data) - anchors, anchors, base)
    for a, extent in enumerate(
        zip(*find_repeat_extents(forward, backward, anchors == 0, 14))
    ):
        contexts = [
            ([data[:a][::-1], data[:b][::-1]], [data[a:], data[b:]])
            for b in anchors
            if b != a
        ]
        matches = [[len(commonprefix(side)) for side in pair] for pair in contexts]
        assert (
            list(extent)
            == np.max(
                [[0, 0], *(match for match in matches if sum(match) >= 14)], axis=0
            ).tolist()
        )


def test_handles_length_threshold_and_edge_case_rows(spark, small_blocks):
    def make_text(seed, size: int) -> str:
        return "".join(make_unique_words(seed, size)).replace("\xe9", "z")[:size]

    texts = [
        f"{make_text(n, 90)}{n}{make_text(size, size)}{n}{make_text(-n, 70)}"
        for size in (399, 400, 401)
        for n in (1, 2)
    ]
    texts += [
        make_text("halves", 600),
        make_text("halves", 600)[:300],
        make_text("halves", 600)[300:],
        make_text("own", 450) * 2,
    ]
    texts += [
        "ab" * 200,
        "cd" * 201,
        "\xe9" + make_text("cut", 399),
        "\xa9" + make_text("cut", 399),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        *[(50, make_text("row", 500))] * 2,
        (None, make_text("null", 500)),
        (None, make_text("null", 450)),
    ]
    assert_removes_repeats(
        spark, rows + [(n, make_text("hot", 700)) for n in range(100, 130)], 400
    )


@pytest.mark.parametrize(
    ("length", "bucket_limit"), [(20, 10_000), (16, 3), (70, 10_000)]
)
def test_handles_small_alphabet_and_oversized_buckets(
    spark, small_blocks, length, bucket_limit
):
    rng = random.Random(length)
    weights = [length // 8, 1]
    rows = [
        (n, "".join(rng.choices("ab", weights, k=rng.randrange(300))))
        for n in range(60)
    ]
    rows.append((60, "".join(rng.choices("abc", k=70_000))))
    assert_removes_repeats(spark, rows, length, bucket_limit=bucket_limit)


def test_substring_in_oversized_buckets_does_not_match_itself(spark):
    """Uses synthetic strings whose first and last 399 bytes are both frequent. Only half occur twice in full."""
    middles = ["".join(random.Random(n).choices("abcdefgh", k=398)) for n in range(12)]
    texts = [f"<{middle}{last}" for middle in middles for last in ">123"]
    texts += [f"{first}{middle}>" for middle in middles for first in "123"]
    texts += [f"(<{middle}>)" for middle in middles[::2]]
    assert_removes_repeats(spark, list(enumerate(texts)), 400, bucket_limit=2)


def test_exact_repeats_query_matches_brute_force(spark, shop_data):
    rows = collect_rows(table(spark, shop_data, "documents").select("doc_id", "text"))
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force_dedup(rows, 400)
    ]
    assert_same_rows(exact_repeats(spark, shop_data), expected)
