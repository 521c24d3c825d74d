"""Bounded sampling of labelled documents for training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.llm.tasks import materialize

MAX_LABELS = 200_000


def sample_labels(
    labels_df: DataFrame, label_column: Column, limit: int = MAX_LABELS
) -> DataFrame:
    """Return `doc_id` and `label` for at most `limit` documents, sampled by hash, with a broadcast hint.

    Rows with a null id or label are dropped. If a document has conflicting labels, the highest is used.
    """
    valid_df = labels_df.select(
        "doc_id", label_column.cast("int").alias("label")
    ).dropna()
    deduplicated_df = valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    return F.broadcast(
        materialize(
            deduplicated_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
        )
    )
