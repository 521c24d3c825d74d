"""Tests for compact windows and repeated passage removal against brute-force reference implementations."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from clickweir.llm.arrays import RaggedArray
from clickweir.llm.compact_windows import compact_windows, similar_windows
from clickweir.llm.passages import find_repeated_passages, remove_repeated_passages
from clickweir.llm.place_search import ExcerptSearch
from clickweir.llm.queries import table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    make_unique_words,
    make_shingles,
    split_words,
)

WIDTH = 46


def removed_words(passages_df) -> dict[int, set[int]]:
    return {
        row.doc_id: {n for start, end in row.passages for n in range(start, end)}
        for row in passages_df.collect()
    }


def brute_force_repeats(rows: list[tuple]) -> tuple[dict, dict]:
    """Return each document's word positions that duplicate an earlier document, as (exact, exact or near) matches."""
    seen = set()
    windows_by_shingle = defaultdict(list)
    exact = defaultdict(set)
    near = defaultdict(set)
    for doc_id, text in sorted(rows):
        shingles = [hash(shingle) for shingle in make_shingles(text)]
        windows = [
            tuple(shingles[n : n + WIDTH]) for n in range(len(shingles) - WIDTH + 1)
        ]
        for n, window in enumerate(windows):
            current = set(window)
            candidates = (
                set(other)
                for other in windows_by_shingle.get(window[0], ())
                if window[-1] in other
            )
            if window in seen:
                exact[doc_id].update(range(n, n + 50))
            if window in seen or any(
                5 * len(current & other) >= 4 * len(current | other)
                for other in candidates
            ):
                near[doc_id].update(range(n, n + 50))
        for window in set(windows) - seen:
            for shingle in set(window):
                windows_by_shingle[shingle].append(window)
        seen.update(windows)
    return exact, near


def test_each_long_subsequence_maps_to_one_window_with_its_min_hash():
    rng, width = random.Random(0), 4
    sizes = np.array([30, 0, 3, 4, 25])
    hashes = RaggedArray.of_sizes(
        np.array(rng.choices(range(12), k=sizes.sum()), np.uint64) << 32, sizes
    )
    windows = list(zip(*compact_windows(hashes, width)))
    covered = [
        (first, last, centre)
        for left, centre, right in windows
        for first in range(left, centre + 1)
        for last in range(max(centre, first + width - 1), right + 1)
    ]
    expected = [
        (first, last, first + hashes.values[first : last + 1].argmin())
        for start, end in zip(hashes.offsets, hashes.offsets[1:])
        for first in range(start, end)
        for last in range(first + width - 1, end)
    ]
    assert sorted(covered) == expected


def test_similar_windows_uses_set_jaccard_similarity():
    rng = random.Random(1)
    tokens, other_tokens = (rng.choices(range(9), k=500) for _ in range(2))
    is_similar = similar_windows(
        np.array(tokens, np.uint64), np.array(other_tokens, np.uint64), 10, 0.6
    )
    for n in range(491):
        left = set(tokens[n : n + 10])
        right = set(other_tokens[n : n + 10])
        assert is_similar[n] == (
            5 * len(left & right) >= 3 * len(left | right)
            and {tokens[n], tokens[n + 9]} <= right
        )


def test_excerpt_search_finds_all_matches_with_repeated_tokens():
    rng, width = np.random.default_rng(0), 10
    for vocab_size, threshold_pct in [
        (3, 100),
        (8, 80),
        (14, 60),
        (25, 50),
        (1000, 80),
    ]:
        sizes = rng.integers(width, 2 * width, 60)
        excerpts = RaggedArray.of_sizes(
            rng.integers(vocab_size, size=sizes.sum(), dtype=np.uint64), sizes
        )
        groups, ids, is_source = (
            np.arange(60) // 20,
            np.arange(60) % 20 // 2,
            rng.random(60) < 0.6,
        )
        windows = [
            (n, excerpts.owners_at(n), excerpts.values[n : n + width])
            for n in excerpts.window_starts(width)
        ]
        sources = [(row, set(tokens)) for _, row, tokens in windows if is_source[row]]
        expected = {
            n
            for n, row, tokens in windows
            for source, other in sources
            if not is_source[row]
            and groups[source] == groups[row]
            and ids[source] < ids[row]
            if {tokens[0], tokens[-1]} <= other
            and 100 * len(other & set(tokens))
            >= threshold_pct * len(other | set(tokens))
        }
        assert (
            set(
                ExcerptSearch(
                    excerpts, groups, ids, is_source, width, threshold_pct / 100
                ).repeats()
            )
            == expected
        )


def test_removes_only_later_copies_of_a_passage(spark, small_blocks, monkeypatch):
    def add_context(n: int, passage: list[str]) -> list[str]:
        return (
            make_unique_words(f"before {n}", 20)
            + passage
            + make_unique_words(f"after {n}", 30)
        )

    monkeypatch.setattr("clickweir.llm.passages.SEGMENT_STARTS", 32)
    original = make_unique_words("long", 200)
    passages = [
        original,
        original,
        replace_words(original, 0, 100),
        original[:100] + ["inserted"] + original[100:],
        original[70:130],
    ]
    passages += (
        [make_unique_words("fifty", 50)] * 2
        + [make_unique_words("short", 49)] * 2
        + [make_unique_words("own", 60) * 2]
    )
    passages += [
        [word.replace("a", "A") + "\n" for word in original],
        replace_words(original, 1, *range(0, 200, 12)),
    ]
    rows = [
        (n, " ".join(add_context(n, passage))) for n, passage in enumerate(passages)
    ]
    passages_df = find_repeated_passages(make_documents(spark, rows))

    removed_lengths = {1: 200, 2: 200, 3: 201, 4: 60, 6: 50, 10: 200}
    assert removed_words(passages_df) == {
        n: set(range(20, 20 + removed_lengths.get(n, 0))) for n, _ in rows
    }
    texts = dict(collect_rows(passages_df.select("doc_id", "text")))
    assert all(
        (
            split_words(texts[n]) == add_context(n, [])
            if n in removed_lengths
            else texts[n] == text
        )
        for n, text in rows
    )


def test_detects_duplicate_passage_composed_of_earlier_fragments(spark):
    passage = make_unique_words("pieced", 60)
    rows = [
        (n, passage[n : n + 5] + make_unique_words(f"carrier {n}", 50))
        for n in range(56)
    ]
    rows += [(100 + n, text) for n, text in rows] + [(300, passage), (301, passage)]
    removed = removed_words(find_repeated_passages(make_documents(spark, rows)))
    assert (removed[300], removed[301]) == (set(), set(range(60)))


def test_removes_all_exact_duplicates_without_false_positives(spark, shop_data):
    docs_df = table(spark, shop_data, "documents")
    removed = removed_words(find_repeated_passages(docs_df))
    exact, near = brute_force_repeats(collect_rows(docs_df.select("doc_id", "text")))
    assert all(
        exact[doc_id] <= positions <= near[doc_id]
        for doc_id, positions in removed.items()
    )
    near_only_counts = [
        sum(len(positions - exact[n]) for n, positions in matches.items())
        for matches in (removed, near)
    ]
    assert near_only_counts[0] >= 0.95 * near_only_counts[1] > 0


def test_passage_removal_preserves_columns_for_edge_case_rows(spark):
    hot_text = " ".join(make_unique_words("hot", 60))
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (20, hot_text),
        (20, hot_text),
        (None, f"{hot_text} tail"),
        *((n, hot_text) for n in range(30, 60)),
    ]
    rows += [(70, "la " * 5_000), (71, "la " * 4_000 + "end")]
    docs_df = make_documents(spark, rows).withColumn("n_chars", F.lit(-1))
    deduplicated_df = remove_repeated_passages(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(*row, -1) for row in [*rows[:14], rows[-2]]] + [
        (None, " tail", 5),
        (71, " end", 4),
    ]
    assert_same_rows(
        deduplicated_df.where("cut = 'extra'").select("doc_id", "text", "n_chars"),
        expected,
    )


def test_removes_duplicate_when_shingles_first_occur_in_dissimilar_document(spark):
    """An earlier variant or excerpt contains most of a passage's shingles, but only the original is similar enough."""
    texts = []
    for n in range(6):
        passage = make_unique_words(f"varied {n}", 60)
        texts += [
            replace_words(passage, (n, 0), 20),
            passage,
            replace_words(passage, (n, 1), 35),
        ]
        passage = make_unique_words(f"excerpted {n}", 60)
        texts += [
            passage[5:50] + make_unique_words(f"rest {n}", 20),
            passage,
            replace_words(passage, (n, 2), 30),
        ]
    rows = list(enumerate(texts))
    _, near = brute_force_repeats(rows)
    assert all(near[doc_id] == set(range(60)) for doc_id, _ in rows[2::3])
    assert removed_words(find_repeated_passages(make_documents(spark, rows))) == {
        n: near[n] for n, _ in rows
    }


def test_near_duplicate_clusters_match_brute_force(spark, monkeypatch):
    """The variants share signatures often enough to split their buckets. One passage contains a repeated phrase."""
    monkeypatch.setattr("clickweir.llm.passages.CELL_WINDOWS", 8)
    rng, texts = random.Random(2), []
    for passage in (
        make_unique_words("family", 70),
        make_unique_words("verse", 25)
        + make_unique_words("refrain", 7) * 3
        + make_unique_words("coda", 25),
    ):
        for _ in range(50):
            words = replace_words(
                passage,
                rng.randrange(3),
                *rng.sample(range(0, 70, 3), rng.randint(1, 3)),
            )
            position = rng.randrange(70)
            words[position : position + rng.randrange(2)] = make_unique_words(
                "inserted", rng.randrange(2)
            )
            texts.append(
                make_unique_words(rng.randrange(4), 3) + words[rng.randrange(4) :]
            )
    rows = list(enumerate(texts + texts[::9]))
    _, near = brute_force_repeats(rows)
    assert removed_words(find_repeated_passages(make_documents(spark, rows))) == {
        n: near[n] for n, _ in rows
    }
