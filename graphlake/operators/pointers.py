"""Pointer jumping: resolve pointer chains in a number of passes logarithmic in their length.

Each node points to at most one other. A pass replaces every pointer with its target's pointer,
doubling the distance it spans. Resolved nodes are removed from the working set, so the extra
passes needed by a few long chains do not reshuffle all the short ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, posexplode, struct

from graphlake.operators.frames import can_broadcast, union_all
from graphlake.operators.joins import (
    lookup_join,
    prefilter_for_join,
    shuffle_lookup_join,
)
from graphlake.operators.ordering import with_surrogate_key
from graphlake.storage.scratch import (
    materialize,
    read_scratch_tables,
    store,
    store_result,
)

# A broadcast table can be probed several times in one stage, which saves whole passes.
JUMPS_PER_BROADCAST = 7


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve each node to the root of its pointer chain.

    ``pointers`` has one row per ``node``, with ``next`` (another node in the table, or null at a
    root) and a ``payload``. The result has ``node``, ``hops`` to the root and the root's
    ``payload``. Both are null for a node whose chain reaches a cycle.
    """
    state = pointers.selectExpr(
        "node",
        "next",
        "IF(next IS NULL, 0L, 1L) AS hops",
        "IF(next IS NULL, payload, NULL) AS payload",
    )
    metrics = {
        "open": count("next"),
        "longest": expr("max(IF(next IS NULL, hops, -1))"),
    }
    current = store(state, **metrics)
    span = 1
    resolved_dfs = []
    node_count = current.rows
    # All chains shorter than the span are resolved. Lengths are contiguous, so if none has length
    # span - 1 there are no longer ones either, and every unresolved node must reach a cycle.
    while current.metrics["open"] and current.metrics["longest"] == span - 1:
        active = current.frame.where("next IS NOT NULL")
        resolved = current.frame.where("next IS NULL")
        lookup = union_all([current.frame, *resolved_dfs])
        jumps = _jumps_per_pass(lookup)
        if jumps == 1 and current.metrics["open"] <= node_count / 2:
            lookup = prefilter_for_join(
                lookup, active.selectExpr("next AS node"), ["node"]
            )
        lookup = lookup.toDF("next", "_next", "_hops", "_payload")
        for _ in range(jumps):
            active = _jump_pointers(active, lookup, jumps).selectExpr(
                "node",
                "_next AS next",
                "hops + coalesce(_hops, 0) AS hops",
                "coalesce(payload, _payload) AS payload",
            )
        previous, span = current, span * (jumps + 1)
        # Retain a table only if the next has at most half as many rows, to bound scratch space.
        if jumps == 1 and previous.metrics["open"] <= previous.rows / 2:
            resolved_dfs.append(resolved)
            current = store(active, **metrics)
        else:
            current = store(active.union(resolved), **metrics)
            previous.drop()
    result = union_all([current.frame, *resolved_dfs])
    return result.selectExpr("node", "IF(next IS NULL, hops, NULL) AS hops", "payload")


def longest_chains(pointers: DataFrame) -> DataFrame:
    """Decompose a forest into the fewest, longest chains possible (long-path decomposition).

    ``pointers`` has one row per ``node``, with ``next`` (another node in the table, or null). Each
    node is assigned to the chain of the farthest node that reaches it. The result has ``node``,
    ``chain`` (that farthest node) and ``height`` (its distance), so a node reaches every node of
    greater height in its chain. A node that reaches a cycle forms its own chain.
    """
    return store_result(
        pointers.sparkSession, lambda: _resolve_chains_with_surrogate_keys(pointers)
    ).frame


def _resolve_chains_with_surrogate_keys(pointers: DataFrame) -> DataFrame:
    """Compute :func:`longest_chains` on surrogate keys, then map back to the original nodes."""
    nodes = with_surrogate_key(pointers.select("node", "next"), "node")
    key_map = nodes.select("number", "node")
    encoded = shuffle_lookup_join(
        nodes.select("number", "next"), key_map.toDF("_next", "next"), ["next"], "left"
    )
    chains = materialize(
        _resolve_chains(encoded.selectExpr("number AS node", "_next AS next"))
    )
    chains = shuffle_lookup_join(
        chains.toDF("number", "_chain", "height"),
        key_map.toDF("_chain", "chain"),
        ["_chain"],
        "left",
    )
    return chains.join(key_map.hint("merge"), "number").select(
        "node", "chain", "height"
    )


def _resolve_chains(pointers: DataFrame) -> DataFrame:
    """Assign chains. Resolved nodes propagate nothing, so their maximum is taken once, at the end."""
    state = pointers.selectExpr(
        "node", "next", "struct(0L AS height, node AS chain) AS place"
    )
    passes = [store(state, open=count("next"))]
    span = 1
    prev_active_count = None
    while passes[-1].metrics["open"] not in (0, prev_active_count):
        active = (
            passes[-1]
            .frame.where("next IS NOT NULL")
            .withColumn("stops", array("node"))
        )
        lookup = active.selectExpr("node AS next", "next AS _next")
        jumps = _jumps_per_pass(passes[-1].frame)
        for _ in range(jumps):
            active = _jump_pointers(active, lookup, jumps).selectExpr(
                "node", "_next AS next", "place", "concat(stops, array(next)) AS stops"
            )
        candidate = struct(
            (col("place.height") + col("stop") * lit(span).cast("bigint")).alias(
                "height"
            ),
            "place.chain",
        )
        state = (
            active.select(posexplode("stops").alias("stop", "node"), "next", "place")
            .where("node IS NOT NULL")
            .groupBy("node")
            .agg(
                expr("max(IF(stop = 0, next, NULL)) AS next"),
                F.max(candidate).alias("place"),
            )
        )
        span = span * (jumps + 1)
        prev_active_count = passes[-1].metrics["open"]
        passes.append(store(state, open=count("next")))
    resolved = read_scratch_tables(passes).where("next IS NULL")
    longest = resolved.groupBy("node").agg(F.max("place").alias("place"))
    reaching_cycles = (
        passes[-1].frame.where("next IS NOT NULL").selectExpr("node", "node", "0L")
    )
    return longest.select("node", "place.chain", "place.height").union(reaching_cycles)


def _jumps_per_pass(ahead: DataFrame) -> int:
    return JUMPS_PER_BROADCAST if can_broadcast(ahead) else 1


def _jump_pointers(active: DataFrame, ahead: DataFrame, jumps: int) -> DataFrame:
    if jumps > 1:
        return active.join(ahead, "next", "left")
    return lookup_join(active, ahead, ["next"], "left")
