"""Tests for the label model on simulated votes and the classifier on held-out labels. Toxic examples are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickweir.llm.label_model import LabelModel
from clickweir.llm.queries import table, toxicity_scores
from clickweir.llm.toxicity import ToxicityModel
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, make_unique_words


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(200_000) < 0.2
    rates = [(0.8, 0.02), (0.6, 0.05), (0.5, 0.01), (0.7, 0.1), (0.3, 0.3), (0.6, 0.2)]
    votes = [rng.random(len(y_true)) < np.where(y_true, *rate) for rate in rates]
    votes = np.column_stack(
        [*votes, votes[-1] ^ (rng.random(len(y_true)) < 0.03)]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, np.full(len(counts), np.nan), counts)

    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        (votes == y_true[:, None]).mean(axis=0), abs=0.02
    )
    assert model.correlations[5, 6] > 0.85 and abs(model.correlations[0, 1]) < 0.06
    assert model.parents[6] == 5 or model.parents[5] == 6
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.05 and independent_posterior > 0.8


def test_precision_and_recall_on_held_out_documents(spark, large_shop_data):
    scores_df = toxicity_scores(spark, large_shop_data).join(
        table(spark, large_shop_data, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_rows(scores_df.where("held_out").select("toxic", "predicted"))
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1]) > 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )


def test_held_out_labels_do_not_leak_into_training(spark, shop_data, tmp_path):
    flipped = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    table(spark, shop_data, "labels").withColumn("toxic", flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table(spark, shop_data, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        toxicity_scores(spark, str(tmp_path)), toxicity_scores(spark, shop_data)
    )


def test_classifier_learns_out_of_lexicon_words_without_labels(spark):
    rng = random.Random(0)
    benign_words = make_unique_words("harmless", 60)
    insults = ["idiot", "loser", "scum", "clown", "snorgle"]
    clean = [(n, " ".join(rng.sample(benign_words, 15))) for n in range(600)] + [
        (None, text) for text in EDGE_CASE_TEXTS * 2
    ]
    toxic = [
        (n, " ".join(rng.sample(benign_words, 15) + rng.sample(insults, 3)))
        for n in range(600, 700)
    ]
    docs_df = make_documents(spark, clean + toxic)
    model = ToxicityModel.fit(
        docs_df, spark.createDataFrame([(None, 1), (3, None)], "doc_id long, toxic int")
    )

    filtered_df = model.remove_toxic(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(filtered_df.select("doc_id", "text"), clean)
    eval_df = make_documents(
        spark,
        enumerate(
            [
                None,
                "snorgle",
                make_unique_words("padding", 50_000) + ["IDIOT,", "scum!"],
            ]
        ),
    )
    null_score, out_of_lexicon_score, long_doc_score = (
        score
        for _, score in sorted(
            collect_rows(eval_df.select("doc_id", model.score("text")))
        )
    )
    assert 0 < null_score < out_of_lexicon_score and 0.3 < long_doc_score <= 1
