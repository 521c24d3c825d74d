"""Continuous publishing from an append-only click table to the topic."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickweir.schema import CLICK_SCHEMA
from clickweir.sources.history import REMEMBER_FILES_FOR
from clickweir.sources.topic import Topic, publish_clicks

PUBLISH_EVERY_SECONDS = 1


def start_publishing(
    spark: SparkSession, clicks_dir: str, topic: Topic, checkpoint_dir: str
) -> StreamingQuery:
    """Publish clicks from existing and newly added Parquet files in `clicks_dir`.

    Restarts resume from the checkpoint. Delivery is at-least-once: a crash can cause the last batch to be
    resent. `start_deduplicating` removes the resulting duplicates.
    """
    clicks = (
        spark.readStream.schema(CLICK_SCHEMA)
        .option("maxFileAge", REMEMBER_FILES_FOR)
        .parquet(clicks_dir)
    )
    return (
        clicks.writeStream.foreachBatch(
            lambda batch_df, _: publish_clicks(batch_df, topic)
        )
        .option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=f"{PUBLISH_EVERY_SECONDS} seconds")
        .start()
    )
