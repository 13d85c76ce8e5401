"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitedelta.operators.skew import join_lookup
from sitedelta.sources.scratch import IterationCheckpointer


def _with_min_parent(edges: DataFrame, join_key: str) -> DataFrame:
    min_parents_df = edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min(edges["parent"]).alias("least")
    )
    return join_lookup(edges, min_parents_df, [join_key], "left")


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each edge must point from a ``node`` to a smaller ``parent``. The number of iterations is
    logarithmic in component size. Neighbours are only aggregated to their minimum, so the edges of
    a high-degree node are never collected in one task. Each step is checkpointed, so losing an
    executor recomputes only one step. A checkpoint is released once the next is written.
    """
    node = F.col("node")
    parent = F.col("parent")
    min_parent = F.col("least")
    edges = edges.select(node, parent)
    checkpointer = IterationCheckpointer()
    while True:
        large_star_df = _with_min_parent(edges, "parent").withColumn(
            "parent", F.coalesce(min_parent, parent)
        )
        edges = checkpointer.store(large_star_df.select(node, parent).distinct())
        endpoints_df = edges.select(node, F.lit(1).alias("up")).union(
            edges.select(parent, F.lit(0))
        )
        degrees_df = endpoints_df.groupBy(node).agg(
            F.sum("up").alias("up"), F.count("*").alias("all")
        )
        if degrees_df.filter((F.col("up") > 0) & (F.col("all") > 1)).isEmpty():
            return edges.withColumnRenamed("parent", "root")
        relinked_node = F.when(parent == min_parent, node).otherwise(parent)
        small_star_df = (
            _with_min_parent(edges, "node")
            .select(relinked_node, min_parent)
            .toDF("node", "parent")
        )
        edges = checkpointer.store(small_star_df.distinct())
