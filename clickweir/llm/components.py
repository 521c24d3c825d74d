"""Connected components of a graph of duplicates, which consists mostly of stars and short chains."""

from pyspark.sql import DataFrame

from clickweir.llm.tasks import RELEASE_SHUFFLES
from clickweir.operators.components import connected_components
from clickweir.session import session_defaults


def label_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return a component `label` for each `node` connected to another node by a (`src`, `dst`) edge.

    The label is the ID of a node in the same component. The graph is contracted until no edges remain, and each
    iteration releases its shuffle files.
    """
    with session_defaults(edges_df.sparkSession, RELEASE_SHUFFLES):
        return connected_components(edges_df)
