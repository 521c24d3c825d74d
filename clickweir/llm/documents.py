"""Join keys for matching results back to the rows of a documents table.

A document is identified by its `doc_id` and `text`. IDs may be null or duplicated, so results use a composite key:
`id`, which is `doc_id` with null replaced by the maximum bigint, and `version`, a hash of the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_COLUMNS = ["id", "version"]
MISSING_ID = 2**63 - 1


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def key_columns() -> list[Column]:
    id_col = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MISSING_ID))
    return [id_col.alias("id"), F.xxhash64(text_or_empty()).alias("version")]


def as_doc_id(column: str) -> Column:
    """Convert a key's `id` back to a `doc_id`, replacing the `MISSING_ID` sentinel with null."""
    return F.nullif(F.col(column), F.lit(MISSING_ID))


def keyed_rows(documents: DataFrame) -> DataFrame:
    """Return each document's key, with its original columns nested in a `row` struct to avoid name collisions."""
    return documents.select(*key_columns(), F.struct("*").alias("row"))
