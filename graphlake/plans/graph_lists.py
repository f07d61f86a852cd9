"""Write the graph as sorted text lists with counts, the input format for graph compression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, when

from graphlake.functions.ids import node_kind
from graphlake.graph.links import (
    TARGET_COLUMNS,
    build_graph_rows,
    explode_endpoints,
    build_edges,
    owners,
)
from graphlake.model import KIND_BY_OBJECT_TYPE
from graphlake.operators.frames import create_local_df, union_all
from graphlake.operators.key_sets import KeySet
from graphlake.session import run_concurrently
from graphlake.sinks.graph_files import GZIP, format_edge_lines, write_lines
from graphlake.sources.graph_files import (
    GRAPH_FOLDER,
    parse_edge_lines,
    read_graph_lines,
)
from graphlake.sources.tables import Archive
from graphlake.storage import files
from graphlake.storage.output import OutputFolder
from graphlake.storage.scratch import materialize, store

EDGE_LIST = "graph.edges"
NODE_LIST = "graph.nodes"
LABEL_LIST = "graph.labels"

HISTORY_KINDS = ("ori", "snp", "rel", "rev")


def build_graph_lines(archive: Archive) -> dict[tuple[str, str], DataFrame]:
    """Build graph file lines from the tables, keyed by node type and ``nodes`` or ``edges``."""
    nodes_df = owners(archive).distinct()
    edges_df = build_edges(archive)
    outputs = {}
    for node_type, kind in KIND_BY_OBJECT_TYPE.items():
        outputs[node_type, "nodes"] = nodes_df.where(col("kind") == kind).select(
            "node_id"
        )
        if kind != "cnt":
            outputs[node_type, "edges"] = format_edge_lines(
                edges_df.where(col("src_kind") == kind)
            )
    return outputs


def write_graph_files(archive: Archive, folder: OutputFolder) -> str:
    """Write the output of :func:`build_graph_lines` and return the graph folder path."""
    outputs = build_graph_lines(archive)
    run_concurrently(
        folder.spark,
        lambda key: write_lines(outputs[key], folder, GRAPH_FOLDER, *key),
        outputs,
    )
    return folder.path(GRAPH_FOLDER)


def sort_graph(
    spark: SparkSession, graph_folder: str, output: OutputFolder, codec: str = GZIP
) -> DataFrame:
    """Merge per-type node and edge files into one edge list and sorted node and label lists.

    An edge destination counts as a node even if it has no node line. Each list gets a
    ``.count.txt`` file, and edges and nodes also get a ``.stats.txt`` file with counts by kind.
    These statistics are returned in the columns ``stat``, ``item`` and ``n``.
    """
    edge_lines_df = read_graph_lines(spark, graph_folder, "edges")
    # Compute all three counts with one scan of the edges, and deduplicate with one shuffle.
    occurrences_df = (
        parse_edge_lines(edge_lines_df)
        .withColumn("kinds", concat_ws(":", node_kind("src"), node_kind("dst")))
        .selectExpr(
            "stack(3, 'edges', kinds, 'nodes', dst, 'labels', label) AS (list, line)"
        )
        .union(
            read_graph_lines(spark, graph_folder, "nodes").selectExpr("'nodes'", "line")
        )
        .where("line <> ''")
    )
    counts = store(
        occurrences_df.groupBy("list", "line").count(), partition_by=["list"]
    )

    def get_sorted_list(name: str) -> DataFrame:
        return counts.frame.where(col("list") == name).select("line").orderBy("line")

    lists = {
        EDGE_LIST: edge_lines_df,
        NODE_LIST: get_sorted_list("nodes"),
        LABEL_LIST: get_sorted_list("labels"),
    }
    run_concurrently(
        spark, lambda name: write_lines(lists[name], output, name, codec=codec), lists
    )
    statistics = _write_statistics(counts.frame, output)
    counts.drop()
    return create_local_df(spark, statistics, "stat string, item string, n bigint")


def write_history_hosting_layer(archive: Archive, output: OutputFolder) -> DataFrame:
    """Write the subgraph of origins, snapshots, releases, revisions and their root directories.

    An edge is kept only if both endpoints are in the subgraph. Returns the ``edge_count`` for each
    ``src`` and ``dst`` pair.
    """
    graph_df = build_graph_rows(archive, TARGET_COLUMNS)
    has_history_endpoint = col("src_kind").isin(*HISTORY_KINDS) | (
        col("dst_kind") == "rev"
    )
    in_layer = node_kind("node_id").isin(*HISTORY_KINDS) | col("src_kind").isin(
        "rel", "rev"
    )
    endpoints_df = explode_endpoints(graph_df.where(has_history_endpoint), "src_kind")
    nodes = store(endpoints_df.where(in_layer).select("node_id").distinct())
    edges = store(
        _filter_edges_to_layer(graph_df.where("dst IS NOT NULL"), nodes.frame)
    )

    lists = {
        EDGE_LIST: format_edge_lines(edges.frame),
        NODE_LIST: nodes.frame.orderBy("node_id"),
    }
    run_concurrently(
        output.spark, lambda name: write_lines(lists[name], output, name), lists
    )
    for name, count in ((EDGE_LIST, edges.rows), (NODE_LIST, nodes.rows)):
        files.write_text(output.spark, output.path(f"{name}.count.txt"), f"{count}\n")
    return edges.frame.groupBy("src", "dst").agg(F.count("*").alias("edge_count"))


def _filter_edges_to_layer(edges_df: DataFrame, layer_nodes_df: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in the layer.

    Most edges can be filtered by node kind alone. Only directories and contents need a lookup.
    """
    root_dirs, contents = (
        KeySet(layer_nodes_df.where(node_kind("node_id") == kind))
        for kind in ("dir", "cnt")
    )

    def filter_by_destination(df: DataFrame) -> DataFrame:
        return union_all(
            [
                df.where(col("dst_kind").isin(*HISTORY_KINDS)),
                root_dirs.keep(df.where("dst_kind = 'dir'"), col("dst")),
                contents.keep(df.where("dst_kind = 'cnt'"), col("dst")),
            ]
        )

    dir_entries_df = materialize(
        filter_by_destination(edges_df.where("src_kind = 'dir'"))
    )
    return union_all(
        [
            edges_df.where("src_kind IN ('ori', 'rel', 'rev')"),
            filter_by_destination(edges_df.where("src_kind = 'snp'")),
            root_dirs.keep(dir_entries_df, col("src")),
        ]
    ).select("src", "dst", "name", "perms")


def _write_statistics(
    counts_df: DataFrame, output: OutputFolder
) -> list[tuple[str, str, int]]:
    """Write the count and stats text files, and return the statistics.

    Only a few dozen rows are collected to the driver, one per kind or pair of kinds.
    """
    is_edge = col("list") == "edges"
    kinds = when(is_edge, col("line")).when(col("list") == "nodes", node_kind("line"))
    count_expr = F.sum(when(is_edge, col("count")).otherwise(1))
    kind_counts = counts_df.groupBy("list", kinds).agg(count_expr).collect()
    statistics = []
    for name in ("edges", "nodes", "labels"):
        item_counts = sorted(
            (item, n) for list_name, item, n in kind_counts if list_name == name
        )
        total = sum(n for _, n in item_counts)
        files.write_text(
            output.spark, output.path(f"graph.{name}.count.txt"), f"{total}\n"
        )
        statistics.append((f"{name}.count", "all", total))
        if name != "labels":
            text = "".join(f"{item} {n}\n" for item, n in item_counts)
            files.write_text(output.spark, output.path(f"graph.{name}.stats.txt"), text)
            statistics.extend((f"{name}.stats", item, n) for item, n in item_counts)
    return statistics
