"""Node lists, label lists and structural statistics for the graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from graphlake.functions.binary import to_base64
from graphlake.functions.ids import node_kind, packed_node_kind, unpack_node_id
from graphlake.graph.links import (
    build_graph_rows,
    explode_endpoints,
    build_edges,
    with_packed_endpoints,
)
from graphlake.operators.key_sets import KeySet
from graphlake.operators.ordering import with_position
from graphlake.operators.pagerank import page_rank
from graphlake.sources.tables import Archive
from graphlake.storage.scratch import materialize


def build_node_list(archive: Archive) -> DataFrame:
    """Return the distinct owner and destination nodes, with their ``position`` in byte order."""
    return with_position(_get_distinct_nodes(archive), ["node_id"]).select(
        "node_id", node_kind("node_id").alias("kind"), "stored", "position"
    )


def build_label_list(archive: Archive) -> DataFrame:
    """Return each distinct non-empty label with its ``position`` in byte order and edge count."""
    labeled_edges = build_edges(
        archive, ["snapshot_branches", "directory_entries"]
    ).where("length(name) > 0")
    counts = labeled_edges.groupBy("name").agg(count("*").alias("edge_count"))
    labels = counts.select(to_base64("name").alias("label"), "edge_count")
    return with_position(labels, ["label"]).select("label", "position", "edge_count")


def find_dangling_nodes(archive: Archive) -> DataFrame:
    """Return nodes that are referenced but have no rows of their own, with referrer statistics.

    The dangling nodes are computed first, so only their few edges are shuffled with both endpoints.
    """
    dangling = KeySet(
        materialize(_get_distinct_nodes(archive).where("NOT stored").select("node_id"))
    )
    edges = dangling.keep(
        build_edges(archive).selectExpr("src", "dst AS node_id"), col("node_id")
    )
    return edges.groupBy("node_id").agg(
        count("*").alias("edge_count"),
        count_distinct("src").alias("referrer_count"),
        F.min("src").alias("first_referrer"),
    )


def compute_degree_distribution(archive: Archive) -> DataFrame:
    """Return the in- and out-degree distributions per node kind, counting distinct neighbours."""
    pairs = (
        build_graph_rows(archive, with_aliases=False).select("src", "dst").distinct()
    )
    degrees = (
        explode_endpoints(pairs, "dst")
        .groupBy("node_id")
        .agg(
            expr("count_if(NOT is_owner) AS `in`"),
            expr("count_if(is_owner AND dst IS NOT NULL) AS out"),
        )
    )
    return (
        degrees.unpivot(
            [node_kind("node_id").alias("kind")], ["in", "out"], "direction", "degree"
        )
        .groupBy("kind", "direction", "degree")
        .agg(count("*").alias("node_count"))
    )


def compute_pagerank(archive: Archive, iterations: int = 10) -> DataFrame:
    """Return each node's PageRank ``score``, a measure of how much of the archive depends on it."""
    rows = with_packed_endpoints(build_graph_rows(archive, with_aliases=False))
    ranks = page_rank(rows, iterations, to_sink=packed_node_kind("dst") == "cnt")
    return ranks.select(unpack_node_id("node").alias("node_id"), "score")


def _get_distinct_nodes(archive: Archive) -> DataFrame:
    endpoints = explode_endpoints(build_graph_rows(archive, with_aliases=False))
    return endpoints.groupBy("node_id").agg(F.max("is_owner").alias("stored"))
