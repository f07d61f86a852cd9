"""Export the graph as integer-indexed adjacency lists for graph compression and analysis tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from graphlake.graph.links import build_edges
from graphlake.graph.statistics import build_node_list
from graphlake.operators.joins import lookup_join, sample_for_skew
from graphlake.operators.ordering import OrderedGroups, with_position
from graphlake.session import run_concurrently
from graphlake.sinks.orc import orc_writer
from graphlake.sources.tables import Archive
from graphlake.storage.output import OutputFolder
from graphlake.storage.scratch import materialize


def write_adjacency_lists(archive: Archive, output: OutputFolder) -> DataFrame:
    """Number the nodes in byte order and write four sorted ORC tables.

    ``nodes`` maps ids to numbers. ``forward`` and ``backward`` hold the distinct edges sorted by
    source and by destination. ``offsets`` holds the start and length of each node's list in both.
    Returns each edge with its forward and backward positions. An adjacency list is stored as
    consecutive rows, so it may span many tasks.
    """
    nodes = build_node_list(archive).selectExpr("position AS node_no", "node_id")
    edges = build_edges(archive, with_aliases=False).select("src", "dst")
    skew_sample = sample_for_skew(edges)
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges,
            nodes.toDF(f"{endpoint}_no", endpoint),
            [endpoint],
            sample=skew_sample,
        ).drop(endpoint)
    indexed_edges = materialize(edges.select("src_no", "dst_no").distinct())
    for direction, sort_keys in (
        ("forward", ["src_no", "dst_no"]),
        ("backward", ["dst_no", "src_no"]),
    ):
        indexed_edges = with_position(indexed_edges, sort_keys).withColumnRenamed(
            "position", f"{direction}_position"
        )

    tables = {
        "nodes": nodes.orderBy("node_no"),
        "forward": indexed_edges.select("src_no", "dst_no").orderBy("src_no", "dst_no"),
        "backward": indexed_edges.select("dst_no", "src_no").orderBy(
            "dst_no", "src_no"
        ),
        "offsets": materialize(_offsets(nodes, indexed_edges)).orderBy("node_no"),
    }
    run_concurrently(
        output.spark, lambda name: output.save(orc_writer(tables[name]), name), tables
    )
    return indexed_edges


def _offsets(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    degrees = (
        edges.selectExpr(
            "stack(2, src_no, 1, 0, dst_no, 0, 1) AS (node_no, leaves, arrives)"
        )
        .union(nodes.selectExpr("node_no", "0", "0"))
        .groupBy(lit(0).alias("graph"), "node_no")
        .agg(
            F.sum("leaves").alias("forward_length"),
            F.sum("arrives").alias("backward_length"),
        )
    )
    prefix_sums = OrderedGroups.of(degrees, ["graph"], ["node_no"]).with_earlier(
        forward_start=(F.sum, col("forward_length")),
        backward_start=(F.sum, col("backward_length")),
    )
    columns = (
        "node_no",
        "forward_start",
        "forward_length",
        "backward_start",
        "backward_length",
    )
    return prefix_sums.rows.select(*columns).fillna(0)
