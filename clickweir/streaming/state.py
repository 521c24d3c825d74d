"""Defaults for the state store provider and state partition count. Both are fixed on a query's first run."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickweir.session import is_single_machine, session_defaults

# State per session, user or click outgrows the JVM heap. Changelog checkpointing writes only each batch's changes.
ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Merge session windows within each partition first, so a hot key such as a crawler shuffles only a few rows.
LOCAL_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def start_with_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with the library's default state settings. Explicit session settings take precedence."""
    defaults = LOCAL_SESSION_MERGE_SETTINGS | ROCKSDB_SETTINGS
    if is_single_machine(spark):
        # Every micro-batch commits every state partition, so Spark's default of 200 would overload a few cores.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with session_defaults(spark, defaults):
        return writer.start()
