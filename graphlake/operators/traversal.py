"""Iterative graph traversals that propagate values or paths along edges until convergence."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, inline, lit, struct

from graphlake.operators.frames import union_all
from graphlake.operators.joins import EdgeTable, prefilter_for_join
from graphlake.storage.scratch import (
    ScratchTable,
    materialize,
    read_scratch_tables,
    store,
)

# When the frontier is this small and the edges can be broadcast, materializing a pass costs more
# than computing it, so each pass runs several steps.
SMALL_FRONTIER_ROWS = 200_000
PROPAGATION_STEPS_PER_PASS = 5
EXPANSION_STEPS_PER_PASS = 3
# Most searches converge within this many passes and avoid the setup cost of multi-hop shortcuts.
PASSES_BEFORE_LEAPING = 10


def propagate_min(
    seeds: DataFrame,
    edges: DataFrame | EdgeTable,
    offer: Column,
    passable: Column | None = None,
    leap: Callable[[DataFrame], DataFrame] | None = None,
    relabel: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the minimum value propagated to each reachable node along any path from a seed.

    ``seeds`` has ``node`` and ``value``; any other columns label independent, concurrent searches.
    ``edges`` has ``src`` and ``dst`` and is scanned in every pass. Along each edge that satisfies
    ``passable``, a node sends ``dst`` a message with the value ``offer``; both expressions can
    reference the node's ``value`` and the edge's columns. After ``PASSES_BEFORE_LEAPING`` passes,
    ``leap`` adds multi-hop messages from the frontier to more distant nodes. ``relabel`` maps
    labels that change along an edge to expressions like ``offer``, which lets searches merge.

    Only nodes whose value improved are expanded and materialized again, so cycles are safe.
    """
    edge_table = edges if isinstance(edges, EdgeTable) else EdgeTable(edges)
    search = _MinPropagation(seeds, edge_table, offer, passable, relabel or {})
    passes = [search.record(search.start)]
    while frontier_size := passes[-1].metrics["open"]:
        frontier = passes[-1].frame.where(search.is_open).drop("sent")
        messages = search.step(frontier)
        if leap is not None and len(passes) > PASSES_BEFORE_LEAPING:
            messages = union_all([messages, leap(frontier)])
        visited = read_scratch_tables(passes)
        if frontier_size <= SMALL_FRONTIER_ROWS and edge_table.is_small:
            if search.keys == ["node"]:
                # A step emits at most one message per broadcast edge, and needs no shuffle.
                messages = messages.coalesce(1)
            for _ in range(PROPAGATION_STEPS_PER_PASS - 1):
                messages = search.step_on(messages)
        elif sum(table.rows for table in passes) > SMALL_FRONTIER_ROWS:
            # Shuffle existing values only for the nodes that received a message.
            messages = materialize(search.least(messages))
            visited = prefilter_for_join(visited, messages, search.keys)
        passes.append(search.record(search.improvements(messages, visited)))
    return search.least(read_scratch_tables(passes)).drop("sent")


def expand_recursively(
    start: DataFrame,
    edges: DataFrame,
    step: Callable[[DataFrame, EdgeTable], DataFrame],
) -> DataFrame:
    """Union ``start`` with the results of repeatedly applying ``step``, like a recursive CTE.

    ``step`` must preserve the columns and eventually return an empty result.
    """
    edge_table = EdgeTable(edges)
    passes = [store(start.withColumn("_open", lit(True)), open=count("_open"))]
    while frontier_size := passes[-1].metrics["open"]:
        levels = [step(passes[-1].frame.where("_open").drop("_open"), edge_table)]
        if frontier_size <= SMALL_FRONTIER_ROWS and edge_table.is_small:
            for _ in range(EXPANSION_STEPS_PER_PASS - 1):
                levels.append(step(levels[-1], edge_table))
        levels[-1] = levels[-1].withColumn("_open", lit(True))
        passes.append(store(union_all(levels), open=count("_open")))
    return read_scratch_tables(passes).drop("_open")


class _MinPropagation:
    """The message-passing steps of :func:`propagate_min`.

    Each row holds a node's ``value`` and ``sent``, the minimum value it has already propagated
    along its edges. A node is *open* (active) while ``sent`` is null or greater than ``value``.
    """

    def __init__(
        self,
        seeds: DataFrame,
        edges: EdgeTable,
        offer: Column,
        passable: Column | None,
        relabel: Mapping[str, Column],
    ):
        labels = [name for name in seeds.columns if name not in ("node", "value")]
        self.keys = [*labels, "node"]
        self.is_open = expr("sent IS NULL OR value < sent")
        self._edges = edges
        self._passable = lit(True) if passable is None else passable
        null_value = lit(None).cast(seeds.schema["value"].dataType)
        self._offer = [relabel.get(name, col(name)).alias(name) for name in labels]
        self._offer += [
            col("dst").alias("node"),
            offer.alias("value"),
            null_value.alias("sent"),
        ]
        self._minima = [F.min(name).alias(name) for name in ("value", "sent")]
        self.start = self.least(seeds.withColumn("sent", null_value))

    def least(self, messages: DataFrame) -> DataFrame:
        return messages.groupBy(*self.keys).agg(*self._minima)

    def step(self, frontier: DataFrame) -> DataFrame:
        """Return the messages that the frontier sends to its neighbours."""
        outgoing = self._edges.leaving(frontier.withColumnRenamed("node", "src"))
        return outgoing.where(self._passable).select(*self._offer)

    def step_on(self, messages: DataFrame) -> DataFrame:
        """Advance one hop, returning the messages marked as sent plus the new ones they produce."""
        join_condition = expr("node = src") & self._passable & self.is_open
        outgoing = self.least(messages).join(self._edges.rows, join_condition, "left")
        sent_message = struct(*self.keys, "value", col("value").alias("sent"))
        sent_and_new = array(sent_message, struct(*self._offer))
        return outgoing.select(inline(sent_and_new)).where("node IS NOT NULL")

    def improvements(self, messages: DataFrame, visited: DataFrame) -> DataFrame:
        """Return each node's minimum message, if the node is unvisited or its value improves."""
        return (
            union_all([messages, visited.selectExpr(*self.keys, "value AS known")])
            .groupBy(*self.keys)
            .agg(*self._minima, F.min("known").alias("known"))
            .where("known IS NULL OR value < known")
            .drop("known")
        )

    def record(self, rows: DataFrame) -> ScratchTable:
        return store(rows, open=count_if(self.is_open))
