"""Helpers for building small test corpora. All words and documents are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_NAMES = "id version row label size shard cut spans copy block score words content count item place".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Zw\xf6lf \N{SHOPPING TROLLEY}\x00 a\xa0b",
    "x" * 30_000,
]

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def make_unique_words(seed, num_words: int) -> list[str]:
    """Generate random words of up to 19 bytes that are unique to `seed`."""
    rng = random.Random(f"prose {seed}")
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxy\xe9", k=rng.randint(6, 12)))
        for _ in range(num_words)
    ]


def replace_words(words: list[str], seed, *positions: int) -> list[str]:
    replacements = dict(
        zip(positions, make_unique_words(f"edit {seed}", len(positions)))
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (`doc_id`, `text`) DataFrame with three partitions and extra columns. A text may be a list of words."""
    rows = [
        {"doc_id": doc_id, "text": " ".join(text) if isinstance(text, list) else text}
        for doc_id, text in rows
    ]
    table = pa.Table.from_pylist(
        rows, pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    )
    df = spark.createDataFrame(table, "doc_id bigint, text string").repartition(3)
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("extra")))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(text: str | list[str] | None, width: int = 5) -> list[tuple]:
    words = split_words(" ".join(text) if isinstance(text, list) else text)
    words = [word.translate(_LOWER) for word in words]
    return (
        [tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))]
        if words
        else []
    )
