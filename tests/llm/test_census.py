"""Tests that distributed frequency counts match in-memory counts for any number of shuffle hops."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from clickweir.llm import census
from clickweir.llm.arrays import RaggedArray
from clickweir.llm.words import hash_shingles
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents, make_unique_words


def word_frequencies(docs):
    def process_block(block, get_frequencies):
        hashes = hash_shingles(block["text"], 1)
        return [
            block["id"],
            [
                row.tolist()
                for row in RaggedArray(
                    get_frequencies(hashes.values), hashes.offsets
                ).rows()
            ],
        ]

    schema = pa.schema({"id": pa.int64(), "frequencies": pa.list_(pa.int64())})
    return census.map_with_frequencies(
        docs,
        lambda block: hash_shingles(block["text"], 1).values,
        process_block,
        schema,
        bytes_per_fingerprint=10,
    )


@pytest.mark.parametrize(("max_fan_out", "hops"), [(64, 1), (8, 2), (4, 3)])
def test_frequencies_are_independent_of_hop_count(
    spark, monkeypatch, max_fan_out, hops
):
    def spy_answers(requests_df, span, fan_out):
        recorded_requests.append(requests_df)
        return original_answers(requests_df, span, fan_out)

    recorded_requests = []
    original_answers = census._answers
    overrides = {
        "BLOCK_BYTES": 1_000,
        "TALLY_ENTRIES": 100,
        "MAX_FAN_OUT": max_fan_out,
        "_answers": spy_answers,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(census, name, value)
    rng = random.Random(0)
    vocabulary = make_unique_words("census", 3_000)
    texts = [
        ["everywhere", *rng.choices(vocabulary, k=rng.randrange(30))]
        for _ in range(300)
    ] + [[]] * 20
    counts = Counter(word for words in texts for word in words)

    actual = word_frequencies(make_documents(spark, enumerate(texts)))
    assert_same_rows(
        actual,
        [
            (doc_id, [counts[word] for word in words])
            for doc_id, words in enumerate(texts)
        ],
    )
    assert len(recorded_requests) == hops
    assert (
        max(
            row["count"]
            for row in recorded_requests[-1].groupBy("tally").count().collect()
        )
        <= max_fan_out
    )
