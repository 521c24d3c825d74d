"""Sparse logistic regression on binary bag-of-words features.

Weights are non-negative, so padding a text with benign words can't lower its score. An L1 penalty lets predictive
words explain away those that merely co-occur with them. An L2 penalty that decreases with a word's purity (Wang and
Manning, "Baselines and bigrams", 2012) spreads weight across predictive words, so that each also works on its own.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.llm.arrays import RaggedArray
from clickweir.llm.tasks import Workspace, map_batches
from clickweir.llm.words import BY_SPACE_AND_PUNCTUATION, hash_words

VOCABULARY_SIZE = 2_000
# A word is a vocabulary candidate if its positive rate exceeds the base rate by this many standard deviations.
MIN_Z_SCORE = 3.0
L1_PENALTY = 0.02
L2_PENALTY = 3.0
# Purity is the positive rate of the texts containing a word, smoothed with this many negative pseudo-counts.
PURITY_PRIOR = 2
TOLERANCE = 1e-3
_PREFILTER_SIZE = 1 << 17


def tokenize(texts: pa.Array) -> RaggedArray:
    return hash_words(texts, BY_SPACE_AND_PUNCTUATION)


def lookup_word_indices(words: RaggedArray, vocabulary: np.ndarray) -> RaggedArray:
    """Return the indices of each text's distinct words in the sorted `vocabulary`, dropping unknown words."""
    prefilter = np.zeros(_PREFILTER_SIZE, bool)
    prefilter[vocabulary % _PREFILTER_SIZE] = True
    words = words.where(prefilter[(words.values & _PREFILTER_SIZE - 1).view(np.int64)])
    indices = np.minimum(np.searchsorted(vocabulary, words.values), len(vocabulary) - 1)
    return (
        RaggedArray(indices, words.offsets)
        .where(vocabulary[indices] == words.values)
        .distinct()
    )


@dataclass(frozen=True)
class WordClassifier:
    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Fit on a bounded number of distinct rows with a `text` and a `target` in [0, 1]. Duplicates are dropped.

        Spark selects the vocabulary and encodes each text as a short list of word indices. Only the encoded
        examples are collected to the driver.
        """
        with Workspace(examples.sparkSession) as workspace:
            examples = workspace.save(examples.select("text", "target").distinct())
            n_examples, positives = examples.agg(F.count("*"), F.sum("target")).first()
            base_rate = ((positives or 0) + 0.1) / (n_examples + 1)
            vocabulary = _select_vocabulary(examples, base_rate)
            schema = pa.schema({"places": pa.binary(), "target": pa.float64()})
            encoded = map_batches(
                examples, partial(_encode_batch, vocabulary=vocabulary), schema
            ).groupBy("places")
            encoded = encoded.agg(
                F.sum("target").alias("positives"), F.count("*").alias("count")
            ).toArrow()
        encoded = encoded.sort_by("places")
        features = RaggedArray.of_bytes(encoded["places"], np.uint16)
        targets = (encoded[name].to_numpy() for name in ("positives", "count"))
        return cls(
            vocabulary,
            *_run_coordinate_descent(features, *targets, len(vocabulary), base_rate),
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        features = lookup_word_indices(tokenize(texts), self.vocabulary)
        return _sigmoid(
            self.bias
            + np.bincount(features.owners(), self.weights[features.values], len(texts))
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _select_vocabulary(examples: DataFrame, base_rate: float) -> np.ndarray:
    schema = pa.schema(
        {"word": pa.int64(), "positives": pa.float64(), "texts": pa.int64()}
    )
    counts = map_batches(examples, _count_words, schema).groupBy("word")
    counts = counts.agg(
        F.round(F.sum("positives"), 6).alias("positives"), F.sum("texts").alias("texts")
    )
    z_score = (F.col("positives") - base_rate * F.col("texts")) / F.sqrt(
        base_rate * (1 - base_rate) * F.col("texts")
    )
    candidates = counts.where(
        (F.col("positives") > 1) & (z_score >= MIN_Z_SCORE)
    ).orderBy(z_score.desc(), "word")
    words = [row["word"] for row in candidates.limit(VOCABULARY_SIZE).collect()]
    return np.sort(np.array(words, np.int64).view(np.uint64))


def _count_words(batch: pa.RecordBatch) -> list:
    words = tokenize(batch["text"]).distinct()
    encoded = pc.dictionary_encode(pa.array(words.values.view(np.int64)))
    indices = encoded.indices.to_numpy()
    targets = np.repeat(batch["target"].to_numpy(), words.sizes)
    return [encoded.dictionary, np.bincount(indices, targets), np.bincount(indices)]


def _encode_batch(batch: pa.RecordBatch, vocabulary: np.ndarray) -> list:
    indices, offsets = lookup_word_indices(tokenize(batch["text"]), vocabulary)
    return [
        RaggedArray(indices.astype(np.uint16), offsets).to_binary(),
        batch["target"],
    ]


def _run_coordinate_descent(
    features: RaggedArray,
    positives: np.ndarray,
    counts: np.ndarray,
    n_words: int,
    base_rate: float,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with damped Newton steps until a sweep improves the loss by less than the tolerance."""
    word_order = np.argsort(features.values, kind="stable")
    rows_by_word = list(
        RaggedArray.of_sizes(
            features.owners()[word_order],
            np.bincount(features.values, minlength=n_words),
        ).rows()
    )
    purity = np.array(
        [
            positives[rows].sum() / (counts[rows].sum() + PURITY_PRIOR)
            for rows in rows_by_word
        ]
    )
    l2_penalties = L2_PENALTY * ((1 - purity) / purity) ** 2
    weights = np.zeros(n_words)
    bias = np.log(base_rate / (1 - base_rate))
    margins, best_loss = np.full(len(counts), bias), np.inf

    def compute_newton_step(
        rows: np.ndarray | slice, prior_gradient: float, curvature: float = 0
    ) -> float:
        probs = _sigmoid(margins[rows])
        gradient = (positives[rows] - counts[rows] * probs).sum() + prior_gradient
        return float(
            np.clip(
                gradient
                / ((counts[rows] * probs * (1 - probs)).sum() + curvature + 0.25),
                -1,
                1,
            )
        )

    while True:
        for word in np.argsort(purity, kind="stable")[::-1]:
            prior_gradient = -L1_PENALTY - l2_penalties[word] * weights[word]
            delta = max(
                compute_newton_step(
                    rows_by_word[word], prior_gradient, l2_penalties[word]
                ),
                -weights[word],
            )
            weights[word] += delta
            margins[rows_by_word[word]] += delta
        delta = compute_newton_step(slice(None), base_rate - _sigmoid(bias))
        bias, margins = bias + delta, margins + delta
        penalty = (weights * (L1_PENALTY + l2_penalties * weights / 2)).sum()
        loss = (counts * np.logaddexp(0, margins) - positives * margins).sum() + penalty
        if best_loss - loss <= TOLERANCE * max(loss, 1):
            return weights, float(bias)
        best_loss = loss
