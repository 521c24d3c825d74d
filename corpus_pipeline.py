"""Corpus pipeline: toxicity filtering, document and passage deduplication, decontamination and tokenization.

Each stage takes the session, the previous stage's output, and the data directory containing `labels` and
`benchmark`. All but the last preserve the input columns. Null and empty texts pass through every stage and produce
no tokens; duplicate rows are reduced to one; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.llm.bpe import BytePairTokenizer
from clickweir.llm.decontamination import remove_leaks
from clickweir.llm.documents import text_or_empty
from clickweir.llm.jaccard import JaccardJoin
from clickweir.llm.passages import remove_repeated_passages
from clickweir.llm.queries import fit_toxicity, table
from clickweir.llm.tasks import Workspace, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or higher."""
    return fit_toxicity(docs, sf_dir).remove_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each connected component of near-duplicates."""
    return JaccardJoin(docs).representatives()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each passage only in the first document that contains it, and drop documents left with no words."""
    return remove_repeated_passages(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return remove_leaks(docs, table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `doc_id`, `n_tokens`, `token_ids` and whether decoding reproduces its text."""
    encoded_df = docs.select(
        "doc_id",
        BytePairTokenizer(spark).encode_checked(text_or_empty()).alias("tokens"),
    )
    n_tokens = F.size("tokens.ids").cast("bigint").alias("n_tokens")
    return encoded_df.select(
        "doc_id", n_tokens, F.col("tokens.ids").alias("token_ids"), "tokens.is_lossless"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            docs = workspace.save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
