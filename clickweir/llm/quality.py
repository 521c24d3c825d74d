"""Quality filtering with hard limits on length and repetition, followed by a hashed n-gram likelihood ratio.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets is estimated from trusted
documents and one from the whole raw corpus, as in Xie et al., "Data selection for language models via importance
resampling" (2023). A document's score is the mean log-likelihood ratio per n-gram. Text resembling the trusted
documents scores about 0 or more, while text found only in the raw corpus scores far lower.

Only built-in Spark expressions are used. Documents are never shuffled as exploded rows, and only a fixed number of
bucket counts is collected to the driver. Weights are fixed-point integers (millionths), so sums are order-independent.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.llm.documents import text_or_empty
from clickweir.llm.labels import MAX_LABELS, sample_labels
from clickweir.llm.tasks import long_array

MIN_WORDS = 20
# Must be a power of two, because window hashes are built by repeatedly doubling the width.
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = "#*$%&|<>"
NON_SPACE_WHITESPACE = "\t\n\v\f\r"

BUCKETS = 1 << 15
# Smoothing pseudocount added to each bucket's trusted count and to its expected count under the raw distribution.
# Avoids over-penalizing n-grams that happen to be missing from a small trusted sample.
PRIOR_COUNT = 10
# Interpolation weight of the raw multinomial in the trusted one. Bounds the penalty from any single n-gram.
BACKOFF = 0.05
THRESHOLD = -0.1
MILLIONTHS = 1_000_000


def rate_quality(
    documents: DataFrame,
    trusted: DataFrame,
    threshold: float = THRESHOLD,
    num_buckets: int = BUCKETS,
    max_trusted: int = MAX_LABELS,
) -> DataFrame:
    """Score each row of `documents` against a target distribution fitted on up to `max_trusted` `doc_id`s of `trusted`.

    Returns `doc_id`, `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words` (words in 8-word windows
    that repeat within the text), `base_failed` (under 20 words, or over 30% of them repeated), `kept` and `score`.
    A document is kept if it passes the base rules and scores at least `threshold`.

    Null or blank texts get zero counts and a score of 0, and fail. Duplicate rows are counted and returned separately.
    Without any trusted text all scores are 0, so only the base rules apply. Other columns are ignored.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    weights = long_array(
        _compute_log_ratios(
            texts, sample_labels(trusted, F.lit(1), max_trusted), num_buckets
        )
    )
    metrics = texts.select(
        "doc_id",
        F.inline(
            F.array(_let(_split_words("text"), _build_metrics_fn(weights, num_buckets)))
        ),
    )
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    is_kept = ~base_failed & (F.col("score") >= threshold)
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return metrics.select(
        "doc_id",
        *count_columns,
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "score",
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise recompute it on every lambda invocation."""
    return F.transform(F.array(value), body)[0]


def _split_words(text_column: str) -> Column:
    normalized = F.col(text_column)
    for character in NON_SPACE_WHITESPACE:
        normalized = F.replace(normalized, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(normalized, " "), "")


def _double_window_hashes(hashes: Column, width: int) -> Column:
    """Combine the hashes of `width`-word windows into hashes of windows twice as wide."""
    right_hashes = F.slice(hashes, width + 1, F.size(hashes))
    return F.transform(
        right_hashes, lambda right_hash, i: F.xxhash64(F.get(hashes, i), right_hash)
    )


def _window_hashes(hashes: Column, width: int) -> Column:
    if width == REPEAT_WINDOW:
        return hashes
    return _let(
        hashes,
        lambda bound_hashes: _window_hashes(
            _double_window_hashes(bound_hashes, width), 2 * width
        ),
    )


def _with_ngrams(words: Column, body: Callable[[Column, Column], Column]) -> Column:
    """Apply `body` to the unigram and bigram hashes of `words`."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return _let(
        hashes,
        lambda unigrams: _let(
            _double_window_hashes(unigrams, 1), lambda bigrams: body(unigrams, bigrams)
        ),
    )


def _compute_log_ratios(
    texts: DataFrame, trusted: DataFrame, num_buckets: int
) -> list[int]:
    ngrams = _with_ngrams(_split_words("text"), F.concat)
    exploded = texts.join(trusted, "doc_id", "left").select(
        "label", F.explode_outer(ngrams).alias("ngram")
    )
    counts = exploded.groupBy(F.pmod("ngram", F.lit(num_buckets)).alias("bucket"))
    counts = counts.agg(F.count("ngram"), F.count("label")).collect()
    counts = {
        bucket: (raw, target) for bucket, raw, target in counts if bucket is not None
    }
    raw_total, target_total = (sum(pair[i] for pair in counts.values()) for i in (0, 1))
    ratios = {
        bucket: (target + PRIOR_COUNT) / (raw * target_total / raw_total + PRIOR_COUNT)
        for bucket, (raw, target) in counts.items()
    }
    total_mass = (
        math.fsum(
            ratio * counts[bucket][0] / raw_total for bucket, ratio in ratios.items()
        )
        or 1
    )
    interpolated = (
        BACKOFF + (1 - BACKOFF) * ratios.get(bucket, total_mass) / total_mass
        for bucket in range(num_buckets)
    )
    return [round(math.log(ratio) * MILLIONTHS) for ratio in interpolated]


def _build_metrics_fn(weights: Column, num_buckets: int) -> Callable[[Column], Column]:
    def compute_score(ngrams: Column) -> Column:
        total = F.aggregate(
            ngrams,
            F.lit(0).cast("bigint"),
            lambda acc, ngram: acc
            + F.get(weights, F.pmod(ngram, F.lit(num_buckets)).cast("int")),
        )
        return total / F.greatest(F.size(ngrams), F.lit(1)) / MILLIONTHS

    def compute_metrics(words: Column) -> Column:
        lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count("text", F.lit(f"[{SYMBOLS}]")),
            "n_dup_lines": _let(
                lines,
                lambda bound_lines: F.size(bound_lines)
                - F.size(F.array_distinct(bound_lines)),
            ),
        }
        return _with_ngrams(
            words,
            lambda unigrams, bigrams: F.struct(
                *(count.cast("bigint").alias(name) for name, count in counts.items()),
                _let(_window_hashes(bigrams, 2), _count_repeated_words)
                .cast("bigint")
                .alias("n_repeat_words"),
                _let(F.concat(unigrams, bigrams), compute_score).alias("score"),
            ),
        )

    return compute_metrics


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once. Sorting by hash makes duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["hash"].isin(
                F.get(sorted_windows, i - 1)["hash"],
                F.get(sorted_windows, i + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, count: acc + count)

    sorted_windows = F.sort_array(
        F.transform(
            windows, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
        )
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        _let(_let(sorted_windows, find_duplicate_starts), count_covered_words)
    )
