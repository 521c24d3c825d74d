"""Tests for quality metrics against a Python reference, and for the likelihood ratio on held-out labels."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from clickweir.llm.quality import rate_quality
from clickweir.llm.queries import table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_unique_words,
    split_words,
)


def expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            n + offset
            for n, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_metrics_and_base_rules_on_edge_case_rows(spark):
    rng = random.Random(0)
    repeated_phrase = make_unique_words("twice", 9)
    texts = [" ".join(make_unique_words(n, n)) for n in (7, 8, 19, 20, 60_000)]
    texts += [
        " ".join(repeated_phrase + make_unique_words("filler", n) + repeated_phrase)
        for n in (41, 42)
    ]
    fragments = ["a ", "b\t", "a\n", "\r\n", "#", "\xa0"]
    texts += [
        "".join(rng.choices(fragments, [9, 3, 2, 1, 1, 1], k=n)) for n in range(90)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a\n \n \na\na\r\nA\n\n",
        "la " * 8,
        "la " * 9,
        "<a> & *b* | $5 % #\U0001f6d2\x85\u2028",
    ]
    rows = [*enumerate(texts), (None, texts[3]), (3, texts[3])]
    docs_df = make_documents(spark, rows)
    scored_df = rate_quality(docs_df, trusted=docs_df.limit(0))
    assert_same_rows(
        scored_df,
        [
            (doc_id, *expected_metrics(text), not expected_metrics(text)[-1], 0.0)
            for doc_id, text in rows
        ],
    )


def test_filters_held_out_documents_by_quality(spark, shop_data, capsys):
    docs_df = table(spark, shop_data, "documents")
    labels_df = table(spark, shop_data, "labels")
    scored_df = rate_quality(docs_df, labels_df.where("quality = 1 AND doc_id % 2 = 0"))
    held_out_df = scored_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id").where(
        "NOT base_failed"
    )
    retention_rates = dict(
        collect_rows(
            held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.2

    scored_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    repartitioned_df = rate_quality(
        docs_df.repartition(5), labels_df.where("quality = 1 AND doc_id % 2 = 0")
    )
    assert_same_rows(scored_df, repartitioned_df, tolerance=0)
