"""Weakly supervised toxicity detection using labeling functions, a label model and a downstream classifier.

1. The labeling functions are lexicons and regex patterns. In addition to the English ones below, lexicons are
   induced from any available labeled documents, to cover other languages and corpus-specific slang.
2. The labeling functions vote on every document. `LabelModel` estimates their accuracies and correlations from the
   vote counts, and assigns each vote pattern a posterior probability of being toxic.
3. `WordClassifier` is trained on those probabilistic labels. Scoring uses only this classifier and the document text.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.llm.documents import text_or_empty
from clickweir.llm.label_model import LabelModel
from clickweir.llm.labels import sample_labels
from clickweir.llm.tasks import map_batches
from clickweir.llm.word_classifier import WordClassifier, lookup_word_indices, tokenize

THRESHOLD = 0.3
MAX_LABELS = 50_000
MAX_EXAMPLES = 100_000

# Common abusive terms in English, by category.
LEXICONS = {
    "stupidity": "cretin dimwit dumb halfwit idiot idiotic idiots imbecile moron moronic morons stupid",
    "worthlessness": "deadbeat loser losers lowlife pathetic useless worthless",
    "disgust": "disgusting filth garbage repulsive scum scumbag trash vermin vile",
    "ridicule": "buffoon clown clowns fool fools freak jerk weirdo",
    "profanity": "asshole bastard bitch bullshit dickhead fuck fucking shit",
}
# Regexes for phrasing and spelling that often accompany abuse.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such an? |an? |so )?(?:idiot|moron|loser|stupid|pathetic|disgusting)",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|nobody likes you)\b",
    "threat": r"(?i)\b(?:kill yourself|(?:i will|i'll) (?:kill|hurt) you|hope you die)\b",
    "masked_word": r"[A-Za-z][*@$]{1,3}[A-Za-z]{1,3}\b[^.]",
    "shouting": r"[A-Z]{3,}\W+[A-Z]{3,}\W+[A-Z]{3,}",
    "exclaiming": r"!!",
}
# Induced words are classed as strong or weak by weight. Each class is split across several labeling functions
# so that the label model can measure their agreement.
INDUCED_WEIGHTS = {"strong": (0.8, np.inf), "weak": (0.3, 0.8)}
LABELING_FUNCTIONS_PER_CLASS = 3


@dataclass(frozen=True)
class LabelingFunctions:
    """Named lexicons (as word hashes) and regex patterns. Few enough that every vote combination can be counted."""

    lexicons: dict[str, np.ndarray]
    patterns: dict[str, str]

    @classmethod
    def with_induced(cls, classifier: WordClassifier) -> Self:
        lexicons = {
            name: tokenize(pa.array([words])).values for name, words in LEXICONS.items()
        }
        for name, (low, high) in INDUCED_WEIGHTS.items():
            words = classifier.vocabulary[
                (low <= classifier.weights) & (classifier.weights < high)
            ]
            lexicons |= {
                f"induced_{name}_{i}": words[i::LABELING_FUNCTIONS_PER_CLASS]
                for i in range(LABELING_FUNCTIONS_PER_CLASS)
            }
        return cls(lexicons, PATTERNS)

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    @cached_property
    def _vocabulary(self) -> np.ndarray:
        return np.unique(np.concatenate(list(self.lexicons.values())))

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a binary vote matrix with one row per text and one column per labeling function."""
        word_indices = lookup_word_indices(tokenize(texts), self._vocabulary)
        row_indices = word_indices.owners()
        words = self._vocabulary[word_indices.values]
        votes = [
            np.bincount(row_indices[np.isin(words, lexicon)], minlength=len(texts)) > 0
            for lexicon in self.lexicons.values()
        ]
        votes += [
            pc.match_substring_regex(texts, pattern).to_numpy(False)
            for pattern in self.patterns.values()
        ]
        return np.column_stack(votes).astype(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    voters: LabelingFunctions
    label_model: LabelModel
    classifier: WordClassifier

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_labels: int = MAX_LABELS,
        max_examples: int = MAX_EXAMPLES,
    ) -> Self:
        """Fit the model on `documents` (`doc_id`, `text`) and `labels` (`doc_id`, `toxic`). Either may be empty.

        At most `max_labels` labels are used. The label model is fit on the votes for all documents, and the
        classifier on about `max_examples` distinct texts, sampled by hash. Null text is treated as empty, and rows
        with a null ID or label as unlabeled. Other columns are ignored.
        """
        texts = documents.select("doc_id", text_or_empty().alias("text"))
        texts = texts.join(
            sample_labels(labels, F.col("toxic"), max_labels), "doc_id", "left"
        ).drop("doc_id")
        labeled = texts.dropna().select(
            "text", F.col("label").cast("double").alias("target")
        )
        labeling_functions = LabelingFunctions.with_induced(WordClassifier.fit(labeled))
        label_model, n_documents = _fit_label_model(texts, labeling_functions)

        def with_posterior(batch: pa.RecordBatch) -> list:
            return [
                batch["text"],
                label_model.posterior(labeling_functions.vote(batch["text"])),
            ]

        sample = texts.where(
            F.pmod(F.xxhash64("text"), F.lit(max(n_documents, 1))) < max_examples
        ).select("text")
        examples = map_batches(
            sample,
            with_posterior,
            pa.schema({"text": pa.string(), "target": pa.float64()}),
        )
        return cls(labeling_functions, label_model, WordClassifier.fit(examples))

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text as a whole is toxic. Null and empty texts score like non-toxic text."""
        classifier = self.classifier

        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(classifier.score(texts))

        return F.arrow_udf(toxicity, "double")(text)

    def remove_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows whose `text` scores below `threshold`, preserving duplicates and all columns."""
        return documents.where(self.score(text_or_empty()) < threshold)


def _fit_label_model(
    texts: DataFrame, labeling_functions: LabelingFunctions
) -> tuple[LabelModel, int]:
    bit_positions = np.arange(len(labeling_functions.names))

    def encode_votes(batch: pa.RecordBatch) -> list:
        return [
            (labeling_functions.vote(batch["text"]) << bit_positions).sum(axis=1),
            batch["label"],
        ]

    vote_masks = map_batches(
        texts, encode_votes, pa.schema({"ballot": pa.int64(), "label": pa.int32()})
    )
    vote_counts = (
        vote_masks.groupBy("ballot", "label")
        .count()
        .toArrow()
        .sort_by([("ballot", "ascending"), ("label", "ascending")])
    )
    votes = vote_counts["ballot"].to_numpy()[:, None] >> bit_positions & 1
    counts = vote_counts["count"].to_numpy()
    return LabelModel.fit(
        votes, vote_counts["label"].to_numpy().astype(float), counts
    ), int(counts.sum())
