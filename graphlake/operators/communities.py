"""Community detection in a bipartite graph by modularity optimisation (Barber, 2007).

Working directly on the bipartite graph avoids generating all pairs of nodes that share a neighbour.
Nodes on the same side are independent, so all of them can be reassigned to their best community in
parallel. After convergence, each community merges with its best neighbour and reassignment resumes.

Each reassignment joins the other side's communities, which Spark broadcasts through the driver if
they are small enough. To keep them small, names are replaced with numeric surrogate keys before the
optimisation and restored afterwards.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, expr, struct

from graphlake.operators.joins import HotKeys, lookup_join, sample_for_skew
from graphlake.operators.ordering import with_surrogate_key
from graphlake.operators.pointers import follow_pointers
from graphlake.storage.scratch import ScratchTable, materialize, store

# Weights are fixed-point integers with this scale, so sums are exact in any aggregation order.
_WEIGHT_SCALE = 1 << 24


def detect_bipartite_communities(
    edges: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Return the ``community`` of each ``member``, given distinct (``member``, ``tie``) edges.

    Each tie splits one unit of weight across its edges, so high-degree ties have little influence.
    Reassignment and merging repeat until the modularity gain falls below ``tolerance``. The result
    is deterministic and independent of partitioning.
    """
    edges = materialize(edges.select("member", "tie"))
    sample = sample_for_skew(edges)
    key_mappings = {
        side: with_surrogate_key(edges.select(side).distinct(), side)
        for side in edges.columns
    }
    for side, mapping_df in key_mappings.items():
        edges = _remap_column(edges, side, mapping_df, sample)
    assignments = _optimize_assignments(_Graph(edges, tolerance), tolerance)
    sample = sample_for_skew(assignments)
    for column in assignments.columns:
        assignments = _remap_column(
            assignments,
            column,
            key_mappings["member"].select("number", "member"),
            sample,
        )
    return materialize(assignments)


def _remap_column(
    df: DataFrame, column: str, mapping_df: DataFrame, sample: DataFrame
) -> DataFrame:
    """Replace the values in ``column`` using the (old, new) pairs in ``mapping_df``."""
    joined_df = HotKeys(sample, [column]).shuffle_join(
        df, mapping_df.toDF(column, "_new"), "left"
    )
    return joined_df.withColumn(column, col("_new")).select(*df.columns)


def _optimize_assignments(graph: "_Graph", tolerance: float) -> DataFrame:
    members, ties = graph.settle(graph.singletons())
    while members.rows:
        merged_members, merged_ties = graph.settle(
            graph.merge(members.frame, ties.frame)
        )
        gain = graph.modularity(merged_members) - graph.modularity(members)
        if gain > 0:
            members, ties = merged_members, merged_ties
        if gain < tolerance:
            break
    return members.frame.select("member", "community")


class _Graph:
    """Weighted edges with endpoint degrees. *Assignments* map one side's nodes to communities."""

    def __init__(self, edges: DataFrame, tolerance: float):
        unweighted_df = materialize(edges.select("member", "tie"))
        self._hot = {
            side: HotKeys(sample_for_skew(unweighted_df), [side])
            for side in ("member", "tie")
        }
        weight = ceil(_WEIGHT_SCALE / count("*"))
        tie_weights_df = unweighted_df.groupBy("tie").agg(
            weight.alias("weight"), (weight * count("*")).alias("tie_degree")
        )
        weighted_edges = store(
            self._hot["tie"].join(unweighted_df, tie_weights_df), weight=F.sum("weight")
        )
        member_degrees_df = weighted_edges.frame.groupBy("member").agg(
            F.sum("weight").alias("member_degree")
        )
        self._edges = materialize(
            self._hot["member"].join(weighted_edges.frame, member_degrees_df)
        )
        self._weight = weighted_edges.metrics["weight"] or 1
        self._tolerance = tolerance
        weighted_edges.drop()

    def modularity(self, assignments: ScratchTable) -> float:
        """Return the modularity after the step that produced ``assignments``."""
        return (assignments.metrics["surplus"] or 0) / self._weight

    def singletons(self) -> DataFrame:
        """Assign each member to its own community."""
        columns = ("member", "member AS community", "member_degree AS degree")
        return self._edges.selectExpr(*columns).distinct()

    def settle(self, members: DataFrame) -> tuple[ScratchTable, ScratchTable]:
        """Alternately reassign ties and members until the modularity converges."""
        previous_modularity = -math.inf
        while True:
            ties = self._move("tie", "member", members)
            updated_members = self._move("member", "tie", ties.frame)
            if self.modularity(updated_members) - previous_modularity < self._tolerance:
                return updated_members, ties
            members = updated_members.frame
            previous_modularity = self.modularity(updated_members)

    def merge(self, members: DataFrame, ties: DataFrame) -> DataFrame:
        """Merge each community with its best neighbour, if any, and return member assignments."""
        labelled_edges = self._edges
        for side, assignments, alias in (("member", members, "a"), ("tie", ties, "b")):
            labels_df = assignments.select(side, col("community").alias(alias))
            labelled_edges = self._hot[side].join(labelled_edges, labels_df)
        community_edges = materialize(
            labelled_edges.where("a <> b")
            .selectExpr("stack(2, a, b, b, a) AS (node, next)", "weight")
            .groupBy("node", "next")
            .agg(F.sum("weight").alias("weight"))
        )
        community_degrees = (
            members.selectExpr("community", "degree AS of_members", "0 AS of_ties")
            .union(ties.selectExpr("community", "0", "degree"))
            .groupBy("community")
            .agg(expr("double(sum(of_members))"), expr("double(sum(of_ties))"))
        )
        sample = sample_for_skew(community_edges)
        for endpoint in ("node", "next"):
            endpoint_degrees = community_degrees.toDF(
                endpoint, f"{endpoint}_members", f"{endpoint}_ties"
            )
            community_edges = lookup_join(
                community_edges, endpoint_degrees, [endpoint], sample=sample
            )
        expected_weight = (
            expr("node_members * next_ties + node_ties * next_members") / self._weight
        )
        best_neighbours = materialize(
            community_edges.withColumn("surplus", col("weight") - expected_weight)
            .where("surplus > 0")
            .groupBy("node")
            .agg(expr("max(struct(surplus, next)).next AS next"))
        )
        # Each best-neighbour chain ends in a mutual pair. Make its lower id the root.
        pointers = lookup_join(
            best_neighbours, best_neighbours.toDF("next", "back"), ["next"]
        ).selectExpr(
            "node",
            "IF(back = node AND node < next, NULL, next) AS next",
            "node AS payload",
        )
        merge_targets = follow_pointers(pointers).selectExpr(
            "node AS community", "payload AS merged"
        )
        merged_df = lookup_join(members, merge_targets, ["community"], "left")
        return materialize(
            merged_df.withColumn("community", coalesce("merged", "community"))
        )

    def _move(
        self, side: str, other_side: str, other_assignments: DataFrame
    ) -> ScratchTable:
        """Assign each node to the community that maximises observed minus expected edge weight."""
        community_degrees = other_assignments.groupBy("community").agg(
            expr("double(sum(degree)) AS size")
        )
        candidate_weights = (
            self._hot[other_side]
            .join(self._edges, other_assignments.select(other_side, "community"))
            .groupBy(side, col(f"{side}_degree").alias("degree"), "community")
            .agg(F.sum("weight").alias("weight"))
        )
        excess_weight = col("weight") - col("degree") * col("size") / self._weight
        assignments = (
            lookup_join(
                candidate_weights,
                community_degrees,
                ["community"],
                sample=sample_for_skew(other_assignments),
            )
            .groupBy(side, "degree")
            .agg(
                F.max(struct(excess_weight.alias("surplus"), "community")).alias("best")
            )
            .select(side, "degree", "best.*")
        )
        return store(assignments, surplus=F.sum("surplus"))
