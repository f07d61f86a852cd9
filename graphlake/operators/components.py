"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from graphlake.operators.joins import lookup_join, sample_for_skew
from graphlake.operators.pointers import follow_pointers
from graphlake.storage.scratch import materialize, store


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``src``, ``dst``) with a ``component``, a member's ID.

    Each contraction points every node at one neighbour and merges the resulting trees. The first
    round follows edge direction, which collapses most of a graph that converges on a few roots.
    Later rounds use the minimum neighbour, which halves the remaining graph at least every two
    rounds. No task ever holds an entire component or a node's full adjacency list.
    """
    remaining = store(edges.select("src", "dst"))
    mappings = []
    while not mappings or remaining.rows:
        roots = follow_pointers(
            _select_parent_pointers(remaining.frame, along_edges=not mappings)
        )
        mapping = roots.select("node", coalesce("payload", "node").alias("component"))
        mappings.append(mapping)
        contracted = _relabel_nodes(remaining.frame, mapping, "src", "dst")
        previous = remaining
        remaining = store(contracted.where("src <> dst").distinct())
        previous.drop()
    components = mappings.pop()
    while mappings:
        components = materialize(
            _relabel_nodes(mappings.pop(), components, "component")
        )
    return components


def _select_parent_pointers(edges: DataFrame, along_edges: bool) -> DataFrame:
    if not along_edges:
        edges = edges.selectExpr("greatest(src, dst) AS src", "least(src, dst) AS dst")
    candidates = edges.selectExpr(
        "stack(2, src, nullif(dst, src), dst, NULL) AS (node, next)"
    )
    pointers = candidates.groupBy("node").agg(F.min("next").alias("next"))
    return pointers.withColumn("payload", col("node"))


def _relabel_nodes(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace the node IDs in each column with the components they were merged into."""
    relabeled, sample = df, sample_for_skew(df)
    for column in columns:
        joined = lookup_join(
            relabeled, mapping.toDF(column, "_merged"), [column], "left", sample
        )
        relabeled = joined.withColumn(column, coalesce("_merged", column)).select(
            *df.columns
        )
    return relabeled
