"""Reachability queries of unbounded depth.

Source trees are wide but shallow, so they are traversed level by level. Commit histories can be a
million revisions deep, so each iteration covers many revisions at once. File edges make up most of
the graph but end at leaf nodes, so they are excluded from the iterations and read once at the end.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    nullif,
    shiftleft,
    shiftright,
    when,
    year,
)

from graphlake.functions.dates import utc_date
from graphlake.functions.ids import (
    node_id,
    node_kind,
    origin_node_id,
    pack_node_id,
    packed_node_kind,
)
from graphlake.graph.edge_index import EdgeIndex
from graphlake.graph.links import (
    build_graph_rows,
    explode_endpoints,
    build_edges,
    origins,
    with_packed_endpoints,
)
from graphlake.operators.blocks import BlockedGraph
from graphlake.operators.frames import union_all
from graphlake.operators.joins import lookup_join, prefilter_for_join, sample_for_skew
from graphlake.operators.key_sets import KeySet
from graphlake.operators.pointers import follow_pointers, longest_chains
from graphlake.operators.traversal import propagate_min
from graphlake.sources.tables import Archive
from graphlake.storage.scratch import materialize

# Matches edges between chain positions that are not already implied by the order within a chain.
IS_JUMP_EDGE = "src <> dst OR dst_height < src_height"

_IS_FILE_EDGE = "dst_kind = 'cnt'"
_IS_PARENT_EDGE = "parent_rank IS NOT NULL"
# A ranked search packs the rank into the high 32 bits of its value and the height into the low 32.
_HEIGHT_BITS = 32
_MAX_RANK = (1 << 31) - 1


class ReachabilityIndex:
    """A reachability index based on a chain decomposition of first-parent history.

    Each revision has a ``height`` on its ``chain`` and reaches all greater heights on that chain.
    Any other node is a single-node chain with height 0. A search therefore tracks one height per
    chain, and needs one iteration per chain transition instead of one per revision.

    ``places`` holds each revision's ``node``, ``chain`` and ``height``. ``jumps`` holds the
    remaining edges, from ``src_height`` on chain ``src`` to ``dst_height`` on chain ``dst``.
    """

    def __init__(self, edges: DataFrame):
        """Build the index from the output of :func:`graphlake.graph.links.build_edges`."""
        self.places = longest_chains(_get_first_parents(edges))
        inner_edges = edges.where(f"NOT {_IS_FILE_EDGE}")
        is_history_edge = expr("src_kind = 'rev' OR dst_kind = 'rev'")
        history_edges = inner_edges.where(is_history_edge).select("src", "dst")
        other_edges = inner_edges.where(~is_history_edge).selectExpr(
            "src", "dst", "0L AS src_height", "0L AS dst_height"
        )
        jumps = union_all([self._place(history_edges, "src", "dst"), other_edges])
        self.jumps = materialize(jumps.where(IS_JUMP_EDGE).distinct())

    def forward(self, seeds: DataFrame, jumps: DataFrame | None = None) -> DataFrame:
        """Return the minimum ``height`` reachable on each ``chain`` from a seed ``node``.

        Additional columns in ``seeds`` are labels that identify independent searches. If given,
        ``jumps`` overrides the index's jump edges.
        """
        initial_state = self._place(seeds, "node").withColumnRenamed(
            "node_height", "value"
        )
        message = col("dst_height")
        edge_filter = expr("value <= src_height")
        reached = propagate_min(
            initial_state, self.jumps if jumps is None else jumps, message, edge_filter
        )
        return reached.withColumnsRenamed({"node": "chain", "value": "height"})

    def backward(self, seeds: DataFrame) -> DataFrame:
        """Return, per label, each ``chain`` containing a node that reaches a seed ``node``."""
        seed_positions = self._place(seeds, "node")
        initial_state = seed_positions.withColumn("value", -col("node_height")).drop(
            "node_height"
        )
        reversed_jumps = self.jumps.selectExpr(
            "dst AS src", "src AS dst", "src_height", "dst_height"
        )
        message = -col("src_height")
        edge_filter = expr("value <= -dst_height")
        reached = propagate_min(initial_state, reversed_jumps, message, edge_filter)
        return reached.withColumnRenamed("node", "chain").drop("value")

    def inner_nodes_from(self, seeds: DataFrame, ranked: bool = False) -> DataFrame:
        """Return the seeds and each non-file ``node`` they reach. Intended for only a few labels.

        Set ``ranked`` when there is a single int label and only its minimum per node is needed
        (nulls last). Rows with a greater label may then be omitted, and duplicates may occur.
        """
        labels = [name for name in seeds.columns if name != "node"]
        reached = (
            self._forward_by_rank(seeds, *labels) if ranked else self.forward(seeds)
        )
        chains = materialize(reached.withColumnRenamed("height", "entry"))
        tips = chains.where("entry = 0").selectExpr(*labels, "chain AS node")
        non_tip_nodes = lookup_join(self.places.where("height > 0"), chains, ["chain"])
        return tips.union(
            non_tip_nodes.where("height >= entry").select(*labels, "node")
        )

    def _forward_by_rank(self, seeds: DataFrame, label: str) -> DataFrame:
        """Like :meth:`forward`, but propagate only the minimum ``label`` from each chain's tip.

        That label reaches everything the others would, which avoids traversing a source tree once
        per label. Searches that enter a chain below its tip reach different nodes, so they are
        tracked separately by ``lane``.
        """

        def encode_state(rank: Column, height: Column) -> dict[str, Column]:
            shifted_rank = shiftleft(rank, _HEIGHT_BITS)
            return {
                "lane": when(height > 0, shifted_rank).otherwise(-1),
                "value": shifted_rank + height,
            }

        seed_rank = coalesce(label, lit(_MAX_RANK)).cast("bigint")
        initial_state = self._place(seeds, "node").withColumns(
            encode_state(seed_rank, col("node_height"))
        )
        rank = shiftright("value", _HEIGHT_BITS)
        height = col("value").bitwiseAND((1 << _HEIGHT_BITS) - 1)
        next_state = encode_state(rank, col("dst_height"))
        reached = propagate_min(
            initial_state.select("lane", "node", "value"),
            self.jumps,
            offer=next_state["value"],
            passable=height <= col("src_height"),
            relabel={"lane": next_state["lane"]},
        )
        decoded_rank = nullif(rank, lit(_MAX_RANK)).cast("int")
        return reached.select(decoded_rank, "node", height).toDF(
            label, "chain", "height"
        )

    def _place(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the nodes in each column with their chains, and add ``<column>_height``."""
        sample = sample_for_skew(df)
        for column in columns:
            positions = self.places.withColumnRenamed("node", column)
            df = (
                lookup_join(df, positions, [column], "left", sample)
                .withColumn(column, coalesce("chain", column))
                .withColumn(f"{column}_height", expr("coalesce(height, 0)"))
                .drop("chain", "height")
            )
        return df


def find_reachable_nodes(archive: Archive, seeds: DataFrame) -> DataFrame:
    """Return each distinct ``node`` reachable from a seed ``node``, including the seeds."""
    edges = build_edges(archive, with_aliases=False)
    inner_nodes = materialize(
        ReachabilityIndex(edges).inner_nodes_from(seeds.select("node"))
    )
    return inner_nodes.union(_expand_to_files(inner_nodes, edges)).distinct()


def compute_distances_from_origins(archive: Archive, urls: DataFrame) -> DataFrame:
    """Return each ``node_id`` reachable from the listed origins, with its ``distance`` in hops."""
    edges = build_edges(archive, with_aliases=False)
    listed_origins = KeySet(urls).keep(origins(archive), col("origin"))
    get_blocked_graph = cache(lambda: partition_history_graph(edges))
    inner_nodes = materialize(
        propagate_min(
            listed_origins.selectExpr("node", "0 AS value"),
            EdgeIndex(edges.where(f"NOT {_IS_FILE_EDGE}")),
            offer=col("value") + 1,
            leap=lambda frontier: get_blocked_graph().distances_within_blocks(frontier),
        )
    )
    file_nodes = (
        _expand_to_files(inner_nodes, edges).groupBy("node").agg(F.min("value") + 1)
    )
    return inner_nodes.union(file_nodes).toDF("node_id", "distance")


def partition_history_graph(edges: DataFrame) -> BlockedGraph:
    """Partition the parent edges into blocks along their first-parent trees."""
    roots = follow_pointers(
        _get_first_parents(edges).withColumn("payload", col("node"))
    )
    layout = roots.selectExpr("node", "coalesce(payload, '') AS root", "hops AS depth")
    return BlockedGraph(layout, edges.where(_IS_PARENT_EDGE).select("src", "dst"))


def find_containing_origins(archive: Archive, node_ids: DataFrame) -> DataFrame:
    """Pair each listed ``node_id`` with every ``origin`` from which it is reachable."""
    edges = build_edges(archive, with_aliases=False)
    predecessors = edges.selectExpr("dst AS node_id", "src AS node")
    seeds = materialize(KeySet(node_ids).keep(predecessors, col("node_id")).distinct())
    containing_origins = (
        ReachabilityIndex(edges).backward(seeds).where(node_kind("chain") == "ori")
    )
    urls = origins(archive).withColumnRenamed("node", "chain")
    return lookup_join(containing_origins, urls, ["chain"]).select("node_id", "origin")


def compute_takedown_cascade(archive: Archive, masked_ids: DataFrame) -> DataFrame:
    """Return the masked nodes and all nodes that origins can reach only through them.

    The ``masked`` column indicates whether the ``node_id`` itself is in the takedown list.
    """
    graph_rows = build_graph_rows(archive, with_aliases=False)
    nodes = explode_endpoints(graph_rows).selectExpr("node_id AS node")
    masked_keys = KeySet(masked_ids)
    masked_nodes = materialize(masked_keys.keep(nodes, col("node")).distinct())
    # Dropping edges into masked nodes lets both searches share one graph: the first starts at those
    # nodes, and the second, from the unmasked origins, cannot enter them.
    edges = masked_keys.remove(graph_rows.where("dst IS NOT NULL"), col("dst"))
    unmasked_origins = masked_keys.remove(origins(archive), col("node"))
    seeds = masked_nodes.selectExpr("false AS needed", "node")
    seeds = seeds.union(unmasked_origins.selectExpr("true", "node"))
    reached = ReachabilityIndex(edges).inner_nodes_from(seeds)
    node_flags = materialize(
        reached.groupBy("node").agg(F.max("needed").alias("needed"))
    )
    removed, retained = (
        node_flags.where(condition).select("node")
        for condition in ("NOT needed", "needed")
    )

    # Only files under removed nodes can be orphaned, so recheck only the edges to those files.
    candidates = materialize(_expand_to_files(removed, edges).distinct())
    referrers = prefilter_for_join(
        edges.where(_IS_FILE_EDGE).selectExpr("src", "dst AS node"),
        candidates,
        ["node"],
    )
    retained_files = (
        lookup_join(referrers, retained.toDF("src"), ["src"], "semi")
        .select("node")
        .distinct()
    )
    removable = removed.union(candidates.join(retained_files, "node", "anti")).toDF(
        "node_id"
    )
    return masked_keys.flag(removable, col("node_id"), "masked")


def compute_growth_by_year(archive: Archive) -> DataFrame:
    """Count the nodes of each ``kind`` first reached by a visit in each UTC ``year``.

    ``total_nodes`` is the cumulative count, matching a dataset exported at the end of that year.
    """
    visits = archive.visit_statuses.withColumn("year", year(utc_date("date")))
    visited_node = explode(
        array_compact(array(origin_node_id("origin"), node_id("snp", "snapshot")))
    )
    first_year = F.min("year").alias("year")
    seeds = visits.select("year", visited_node.alias("node")).withColumn(
        "node", pack_node_id("node")
    )
    seeds = seeds.groupBy("node").agg(first_year)
    non_origin_edges = with_packed_endpoints(
        build_edges(archive, with_aliases=False).where("src_kind <> 'ori'")
    )
    reached = ReachabilityIndex(non_origin_edges).inner_nodes_from(seeds, ranked=True)
    inner_nodes = materialize(reached.groupBy("node").agg(first_year))
    file_nodes = (
        _expand_to_files(inner_nodes, non_origin_edges).groupBy("node").agg(first_year)
    )
    # Window partitions stay small: each has at most one row per calendar year.
    cumulative_window = Window.partitionBy("kind").orderBy("year")
    return (
        inner_nodes.union(file_nodes)
        .groupBy("year", packed_node_kind("node").alias("kind"))
        .agg(count("*").alias("new_nodes"))
        .withColumn("total_nodes", F.sum("new_nodes").over(cumulative_window))
    )


def _expand_to_files(reached: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each ``node`` in the materialized ``reached`` with one row per file it references."""
    file_edges = edges.where(_IS_FILE_EDGE).selectExpr("src AS node", "dst")
    matched_edges = lookup_join(
        prefilter_for_join(file_edges, reached, ["node"]), reached, ["node"]
    )
    return matched_edges.withColumn("node", col("dst")).select(*reached.columns)


def _get_first_parents(edges: DataFrame) -> DataFrame:
    """Return each revision in the parent edges as ``node``, with its first parent as ``next``."""
    candidates = edges.where(_IS_PARENT_EDGE).selectExpr(
        "stack(2, src, dst, parent_rank, dst, NULL, NULL) AS (node, next, parent_rank)"
    )
    return candidates.groupBy("node").agg(min_by("next", "parent_rank").alias("next"))
