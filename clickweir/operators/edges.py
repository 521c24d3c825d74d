"""Edge list utilities. Edges have `src` and `dst` columns, and node attributes are keyed by `node`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge into two directed edges, preserving its other columns."""
    attribute_cols = [name for name in edges.columns if name not in ("src", "dst")]
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(
        F.inline(F.array(F.struct("src", "dst"), reversed_edge)), *attribute_cols
    )


def relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Map the values in `columns` from `node` to `label` using `labels`, leaving unmatched values unchanged."""
    original_cols = df.columns
    for column in columns:
        joined = df.join(
            labels.select("node", "label").toDF(column, "_label"), column, "left"
        )
        df = joined.withColumn(column, F.coalesce("_label", column)).select(
            *original_cols
        )
    return df
