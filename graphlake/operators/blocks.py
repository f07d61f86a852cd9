"""Compute path lengths in graphs that are too deep to traverse at one hop per Spark job.

The graph is partitioned into bounded-size blocks that co-locate neighbouring nodes. Each task
traverses one block in memory, and Spark propagates values between blocks. The number of iterations
therefore depends on how many blocks a path crosses, not on its length. The partitioning affects
only performance, never results.
"""

import heapq
import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id, struct, when

from graphlake.operators.frames import union_all
from graphlake.operators.joins import lookup_join
from graphlake.storage.scratch import materialize, read_scratch_tables, store

EDGES_PER_BLOCK = 300_000

_VALUES_SCHEMA = "node string, value int"


class BlockedGraph:
    """A directed graph with each edge stored in the block of its source node."""

    def __init__(self, node_groups: DataFrame, edges: DataFrame):
        """Partition the graph into blocks of related nodes.

        ``node_groups`` maps each ``node`` to its group's ``root`` and its ``depth`` in that group;
        ``edges`` has ``src`` and ``dst``. Small groups stay in one block, and large groups are
        split by depth. Nodes are weighted by out-degree (at least one), so dense regions get more
        blocks.
        """
        spark = node_groups.sparkSession
        out_edges_df = edges.selectExpr("src AS node", "dst").distinct()
        adjacency = store(node_groups.join(out_edges_df, "node", "left"))
        min_blocks = math.ceil(adjacency.rows / EDGES_PER_BLOCK)
        adjacency_df = adjacency.frame
        range_keys = ["root"]
        if min_blocks > 1:
            large_groups = (
                adjacency_df.groupBy("root")
                .count()
                .where(col("count") > EDGES_PER_BLOCK)
            )
            adjacency_df = lookup_join(
                adjacency_df, materialize(large_groups), ["root"], "left"
            )
            range_keys.append(when(col("count").isNotNull(), struct("depth", "node")))
        partitioned_df = adjacency_df.repartitionByRange(
            max(min_blocks, spark.sparkContext.defaultParallelism), *range_keys
        )
        blocked_df = materialize(
            partitioned_df.select("node", "dst", spark_partition_id().alias("block"))
        )
        adjacency.drop()
        self._blocks = materialize(blocked_df.select("node", "block").distinct())
        self._edges = blocked_df.where("dst IS NOT NULL").selectExpr(
            "node AS src", "dst", "block"
        )

    def distances_within_blocks(
        self, seeds: DataFrame, edge_length: int = 1
    ) -> DataFrame:
        """Propagate the distances in ``seeds`` (``node``, ``value``) within each seed's block."""
        seeds_df = materialize(seeds.join(self._blocks, "node"))
        return self._walk(
            seeds_df,
            seeds_df,
            lambda edges, block_seeds: _compute_shortest_distances(
                edges, block_seeds, edge_length
            ),
        )

    def longest_paths(self) -> DataFrame:
        """Return each ``node`` with the node count of the longest path from it as ``value``.

        Nodes that can reach a cycle are excluded.
        """
        sources = self._edges.select(col("src").alias("node")).distinct()
        sinks = self._blocks.join(sources, "node", "anti").select(
            "node", lit(1).alias("value")
        )
        resolved = [store(sinks)]
        dependencies = self._edges.select("block", col("dst").alias("node"))
        messages = [
            store(lookup_join(dependencies, resolved[0].frame, ["node"]).distinct())
        ]
        dependencies = store(
            dependencies.distinct().join(self._blocks, ["block", "node"], "anti")
        )
        while messages[-1].rows:
            received_df = read_scratch_tables(messages)
            latest_df = messages[-1].frame.withColumn("is_new", lit(True))
            inputs = (
                union_all([latest_df, read_scratch_tables(messages[:-1])])
                if resolved[1:]
                else latest_df
            )
            resolved.append(
                store(self._walk(latest_df, inputs, _compute_longest_paths))
            )
            if not dependencies.rows:
                break
            pending_df = dependencies.frame.join(received_df, ["block", "node"], "anti")
            messages.append(store(pending_df.join(resolved[-1].frame, "node")))
        return read_scratch_tables(resolved)

    def _walk(self, changed: DataFrame, inputs: DataFrame, traverse_fn) -> DataFrame:
        """Apply ``traverse_fn`` to the edges and inputs of each block listed in ``changed``."""
        # Safe to broadcast: one integer per block, and one block per task.
        active_blocks = broadcast(changed.select("block").distinct())
        edges = self._edges.join(active_blocks, "block", "semi").toDF(
            "edge_block", "src", "dst"
        )
        inputs = inputs.join(active_blocks, "block", "semi")
        cogrouped = edges.groupBy("edge_block").cogroup(inputs.groupBy("block"))
        return cogrouped.applyInArrow(traverse_fn, _VALUES_SCHEMA)


def _compute_shortest_distances(
    edges: pa.Table, seeds: pa.Table, edge_length: int
) -> pa.Table:
    """Run multi-source Dijkstra within one block, starting from nodes with known distances."""
    successors = defaultdict(list)
    for src, dst in _zip_columns(edges, "src", "dst"):
        successors[src].append(dst)
    queue = sorted(_zip_columns(seeds, "value", "node"))
    distances = {}
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for successor in successors[node]:
                heapq.heappush(queue, (distance + edge_length, successor))
    return _to_values_table(distances)


def _compute_longest_paths(edges: pa.Table, known: pa.Table) -> pa.Table:
    """Return longest path lengths for a block's nodes that the new values in ``known`` resolve."""
    predecessors = defaultdict(list)
    pending_counts = defaultdict(int)
    path_lengths = defaultdict(int)
    for src, dst in _zip_columns(edges, "src", "dst"):
        predecessors[dst].append(src)
        pending_counts[src] += 1

    def propagate(values: pa.Table) -> dict[str, int]:
        ready = list(_zip_columns(values, "node", "value"))
        resolved = {}
        while ready:
            node, length = ready.pop()
            for predecessor in predecessors[node]:
                path_lengths[predecessor] = max(path_lengths[predecessor], length + 1)
                pending_counts[predecessor] -= 1
                if not pending_counts[predecessor]:
                    resolved[predecessor] = path_lengths[predecessor]
                    ready.append((predecessor, path_lengths[predecessor]))
        return resolved

    propagate(known.filter(known["is_new"].is_null()))
    return _to_values_table(propagate(known.filter(known["is_new"].is_valid())))


def _zip_columns(table: pa.Table, first: str, second: str) -> zip:
    return zip(table[first].to_pylist(), table[second].to_pylist(), strict=True)


def _to_values_table(values_by_node: dict[str, int]) -> pa.Table:
    nodes = pa.array(values_by_node, pa.string())
    values = pa.array(values_by_node.values(), pa.int32())
    return pa.table({"node": nodes, "value": values})
