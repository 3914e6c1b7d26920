"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from meterhouse.scratch import Materializer, broadcast_if_small


def connected_components(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Return a materialized ``node`` to ``component`` mapping for the edges ``(one, other)``.

    Each component is labelled with its smallest node id, and that node has no row of its own. Each
    iteration merges every node into its smallest neighbour and drops self-loops. If node ids are
    hashes, an iteration removes a constant fraction of the nodes, so even a long chain converges in
    O(log n) iterations. High-degree nodes are reduced by partial aggregation, and no component is
    ever collected in one place.
    """
    edges = materializer(_orient_edges(edges))
    mappings = []
    while not edges.isEmpty():
        mapping = edges.groupBy(col("one").alias("node")).agg(
            F.min("other").alias("component")
        )
        mappings.append(materializer(mapping))
        contracted = relabel(relabel(edges, "one", mappings[-1]), "other", mappings[-1])
        edges = materializer(_orient_edges(contracted).distinct())
    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        merged_later = labels.join(broadcast_if_small(mapping), "node", "left_anti")
        labels = materializer(
            relabel(mapping, "component", labels).unionByName(merged_later)
        )
    return labels


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace node ids in ``column`` with their labels from the materialized ``components``."""
    mapping = broadcast_if_small(components.toDF("old_name", "new_name"))
    joined = df.join(mapping, col(column) == col("old_name"), "left")
    return joined.withColumn(column, coalesce("new_name", column)).select(*df.columns)


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.selectExpr(
        "greatest(one, other) AS one", "least(one, other) AS other"
    )
    return oriented.filter("one != other")
