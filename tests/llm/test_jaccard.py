"""Tests for the grouped prefix-filter Jaccard join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from clickweir.llm import components, link_counts, tasks
from clickweir.llm.jaccard import JaccardJoin
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    make_unique_words,
    make_shingles,
)


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus with near-threshold clusters, a chain, exact duplicates, shared boilerplate and edge cases."""
    rng, texts = random.Random(0), []
    for cluster in range(12):
        base = make_unique_words(cluster, rng.choice([12, 50, 90, 140]))
        for member in range(14):
            words = replace_words(
                base,
                rng.randrange(3),
                *sorted(rng.sample(range(0, len(base), 3), rng.randrange(4))),
            )
            texts.append(
                make_unique_words("boilerplate", 9) * (cluster % 2)
                + words[rng.randrange(member % 5 + 1) :]
            )
    texts += [
        make_unique_words("chain", 400)[start : start + 100]
        for start in range(0, 300, 10)
    ]
    texts += [
        make_unique_words("edge", 104),
        make_unique_words("edge", 84),
        make_unique_words("just below", 104),
        make_unique_words("just below", 83),
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b\tC",
        "a b c",
        "a b c d",
        "\xc9 b",
        "\xe9 b",
        "la " * 9,
        "la " * 30,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts + [make_unique_words(0, 50)] * 100, -20))


def brute_force_similar_pairs(
    rows: list[tuple], threshold_pct: int
) -> dict[tuple, float]:
    shingle_sets = [(doc_id, set(make_shingles(text))) for doc_id, text in rows]
    pairs = (
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x and y
    )
    return {
        (a, b): overlap / union
        for a, b, overlap, union in pairs
        if 100 * overlap >= threshold_pct * union
    }


def expected_component_labels(ids: list[int], edges) -> dict[int, int]:
    labels = dict(zip(ids, ids))
    while unconverged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.mark.parametrize("percent", [80, 50])
def test_all_outputs_match_brute_force(spark, small_blocks, percent):
    rows = make_near_duplicate_corpus()
    links = brute_force_similar_pairs(rows, percent)
    labels = expected_component_labels([doc_id for doc_id, _ in rows], links)
    join = JaccardJoin(make_documents(spark, rows), percent / 100)

    assert_same_rows(
        join.components(),
        [(n, len(set(make_shingles(text))), labels[n]) for n, text in rows],
    )
    assert {row.doc_id for row in join.representatives().collect()} == set(
        labels.values()
    )
    degrees = Counter(doc_id for pair in links for doc_id in pair)
    assert_same_rows(
        join.link_counts(), [(doc_id, degrees[doc_id]) for doc_id, _ in rows]
    )
    class_ids = dict(collect_rows(join.membership()))
    class_links = {
        (*sorted((class_ids[a], class_ids[b])), score)
        for (a, b), score in links.items()
        if score < 1
    }
    assert_same_rows(join.links(), class_links)


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    rows = (
        [(5, make_unique_words(1, 30))] * 3
        + [
            (None, make_unique_words(1, 30)),
            (None, make_unique_words(2, 30)),
            (5, make_unique_words(3, 30)),
        ]
        + [(7, None)] * 2
    )
    docs = make_documents(spark, rows)
    join = JaccardJoin(docs)
    expected = [(5, 26, 5)] * 4 + [(None, 26, 5), (None, 26, None)] + [(7, 0, 7)] * 2
    assert_same_rows(join.components(), expected)
    assert join.representatives().dtypes == docs.dtypes
    assert_same_rows(
        join.representatives().select("doc_id", "id"),
        [(n, "extra") for n in (5, None, 5, 7)],
    )


def test_joins_large_near_duplicate_cluster_without_verifying_all_pairs(
    spark, monkeypatch
):
    """The variants, some with exact duplicates, are similar to the base document but mostly not to each other."""

    def spy_verify(join, pairs):
        candidate_counts.append(pairs.count())
        return original_verify(join, pairs)

    candidate_counts = []
    original_verify = JaccardJoin._verify
    base = make_unique_words("family", 150)
    monkeypatch.setattr(JaccardJoin, "_verify", spy_verify)
    variants = [replace_words(base, n, n % 150, n * n % 149) for n in range(1400)]
    docs = make_documents(spark, enumerate([*variants, *variants[:99], base]))
    assert collect_rows(
        JaccardJoin(docs).components().select("component_id").distinct()
    ) == [(0,)]
    assert sum(candidate_counts) < 3 * 1500


def test_counts_cluster_links_without_materializing_pairs(spark, monkeypatch):
    def spy_stored(df):
        stored_df = original_stored(df)
        row_counts.append(stored_df.count())
        return stored_df

    row_counts = []
    original_stored = tasks.stored
    base = make_unique_words("family", 150)
    monkeypatch.setattr(tasks, "stored", spy_stored)
    rows = list(
        enumerate(
            [
                base,
                base,
                *(replace_words(base, n, n % 150, n % 150 + n % 4) for n in range(400)),
            ]
        )
    )
    degrees = Counter(
        doc_id for pair in brute_force_similar_pairs(rows, 80) for doc_id in pair
    )
    assert_same_rows(
        JaccardJoin(make_documents(spark, rows)).link_counts(), degrees.items()
    )
    assert max(row_counts) < 30 * len(rows) < degrees.total() / 10


def test_link_counts_are_independent_of_component_partitioning(spark, monkeypatch):
    """The last texts differ only in their unique words, and link to the base document but not to each other."""
    monkeypatch.setattr(link_counts, "BLOCK_ROOM", 600)
    base = make_unique_words("form", 100)
    rows = make_near_duplicate_corpus() + list(
        enumerate(
            [base, *(base + make_unique_words(f"own {n}", 15) for n in range(5))], 1000
        )
    )
    degrees = Counter(
        doc_id for pair in brute_force_similar_pairs(rows, 80) for doc_id in pair
    )
    assert [degrees[doc_id] for doc_id in range(1000, 1006)] == [5, 1, 1, 1, 1, 1]
    assert_same_rows(
        JaccardJoin(make_documents(spark, rows)).link_counts(),
        [(n, degrees[n]) for n, _ in rows],
    )


def test_intersection_sizes_count_both_frequent_and_rare_values():
    rng = random.Random(0)
    sets = [
        rng.sample(range(-150, 0), rng.randrange(150)) + rng.sample(range(3000), 40)
        for _ in range(170)
    ] + [[]]
    for left, right in [(sets[:70], sets[70:]), (sets, sets), (sets[:1], sets[1:2])]:
        expected = [[len(set(a) & set(b)) for b in right] for a in left]
        assert (
            link_counts.intersection_sizes(pa.array(left), pa.array(right)).tolist()
            == expected
        )


def test_finds_connected_components_using_only_graph_contraction(spark, monkeypatch):
    """Even a small graph must not be coalesced into a single task."""
    monkeypatch.setattr(
        type(spark.range(0)),
        "coalesce",
        lambda *_: pytest.fail("The graph was gathered."),
    )
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(501, 700)),
        (1000, 1001),
        (1001, 1000),
    ]
    nodes_by_label = defaultdict(set)
    for node, label in components.label_connected_components(
        spark.createDataFrame(edges, "src long, dst long")
    ).collect():
        nodes_by_label[label].add(node)
    assert sorted(nodes_by_label.values(), key=min) == [
        set(chain),
        set(range(500, 700)),
        {1000, 1001},
    ]
    assert all(label in nodes for label, nodes in nodes_by_label.items())
