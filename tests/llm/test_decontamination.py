"""Tests for the containment search, checked against a brute-force comparison of documents and benchmark items."""

import pytest

from clickweir.llm import decontamination
from clickweir.llm.decontamination import find_leaks, remove_leaks
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    make_unique_words,
    make_shingles,
)


def make_benchmark(spark, rows):
    return make_documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("filter_bits", [decontamination.FILTER_PAGE_BITS, 64])
def test_finds_items_of_any_length_at_any_position(spark, monkeypatch, filter_bits):
    """The result is unchanged when the Bloom filter is saturated and matches everything."""
    if filter_bits == 64:
        monkeypatch.setattr(
            decontamination,
            "_bloom_filter",
            lambda *_: decontamination.np.full(8, 255, "uint8"),
        )
    items = [
        (size, make_unique_words(f"item {size}", size))
        for size in (5, 6, 9, 14, 20, 21, 37, 54, 68, 69, 300)
    ]
    texts = [
        make_unique_words("long", 20_000)
        + items[3][1]
        + make_unique_words("between", 50)
        + items[7][1]
    ]
    for size, words in items:
        for n, variant in enumerate(
            [
                words,
                replace_words(words, 0, size // 2),
                words[:-10],
                words[:-11],
                words[::-1],
            ]
        ):
            texts.append(
                make_unique_words((size, n), 13 * n)
                + variant
                + make_unique_words((n, size), size % 3 * 200)
            )
    rows = list(enumerate(texts))

    expected = []
    for doc_id, text in rows:
        doc_shingles = set(make_shingles(text))
        containment = {
            n: len(doc_shingles & set(make_shingles(item)))
            / len(set(make_shingles(item)))
            for n, item in items
        }
        leaked = {n: score for n, score in containment.items() if score >= 0.8}
        expected.append(
            (doc_id, bool(leaked), sorted(leaked), max(leaked.values(), default=0.0))
        )
    assert any(score == 0.8 for *_, score in expected)
    assert_same_rows(
        find_leaks(make_documents(spark, rows), make_benchmark(spark, items)), expected
    )


def test_handles_edge_case_documents_and_items(spark):
    question = "Which of these made-up rivers is the longest one?"
    benchmark_df = make_benchmark(
        spark, [(9, question), (4, question), (1, None), (2, " ? "), (3, "too short")]
    )
    contaminated_rows = [
        (20, "Q: which of these MADE UP rivers\nis the longest one"),
        (21, "Too short!"),
        (None, question),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (0, None),
        (20, "a text that is too short to say much"),
    ]
    docs = make_documents(spark, clean_rows + contaminated_rows + contaminated_rows[:1])

    expected = [(doc_id, []) for doc_id, _ in clean_rows] + [
        (20, [4]),
        (21, [3]),
        (None, [4]),
        (20, [4]),
    ]
    assert_same_rows(
        find_leaks(docs, benchmark_df).select("doc_id", "item_ids"), expected
    )
    decontaminated_df = remove_leaks(docs, benchmark_df)
    assert decontaminated_df.dtypes == docs.dtypes
    assert_same_rows(decontaminated_df.select("doc_id", "text"), clean_rows)
    assert remove_leaks(docs, benchmark_df.limit(0)).count() == docs.count()


def test_matching_is_case_insensitive_for_non_ascii_text(spark):
    """The questions are synthetic test data."""
    questions = [
        "Quelle rivière a été détournée près du château où l'élève étudiait?",
        "Wie groß ist die Straße, über die zwölf Bären nach Süden müssen?",
        "¿Qué montaña está más allá del río según el niño?",
        "Ποιος ποταμός είναι ο πιο μακρύς της χώρας;",
        "Hangi ırmak kışın daha hızlı akar?",
    ]
    items = [
        *enumerate(questions),
        *((n + 10, question.upper()) for n, question in enumerate(questions)),
    ]
    docs = make_documents(
        spark,
        [(n, f"Before {text} after") for n, text in items]
        + [(20, "É" * 9), (21, None)],
    )
    expected = [(n, True, [n % 10, n % 10 + 10], 1.0) for n, _ in items] + [
        (n, False, [], 0.0) for n in (20, 21)
    ]
    assert_same_rows(find_leaks(docs, make_benchmark(spark, items)), expected)
