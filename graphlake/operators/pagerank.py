"""PageRank for graphs in which most edges end in *sinks*, nodes with no outgoing edges.

Sinks distribute their score uniformly across all nodes. Only their total score matters, and it
equals 1 minus that of the other nodes, so edges into sinks are read only in the last iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, monotonically_increasing_id

from graphlake.operators.joins import HotKeys, lookup_join, sample_for_skew
from graphlake.storage.scratch import ScratchTable, materialize, store


def page_rank(
    pairs: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
    to_sink: Column | None = None,
) -> DataFrame:
    """Compute the ``score`` of every ``node`` over a fixed number of iterations; scores sum to 1.

    ``pairs`` has ``src`` and ``dst`` and is deduplicated; a null ``dst`` only declares a node.
    ``to_sink`` is an optional predicate on ``dst`` that identifies sinks without a lookup.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    pairs = materialize(pairs.select("src", "dst").distinct())
    edges = pairs.where("dst IS NOT NULL")
    nodes = _assign_node_ids(pairs)
    senders = nodes.frame.where("degree > 0").toDF("src", "degree", "sender")
    non_sink_edges = _index_non_sink_edges(
        edges if to_sink is None else edges.where(~to_sink), senders
    )
    node_count = max(nodes.rows, 1)

    def compute_score(base_score: float) -> Column:
        """Return the uniform base score plus the damped inflow from a node's incoming edges."""
        return base_score + damping * coalesce("inflow", lit(0.0))

    hot_senders = HotKeys(sample_for_skew(non_sink_edges), ["sender"])
    base_score, inflow = 1 / node_count, None
    for iteration in range(1, iterations + 1):
        is_last = iteration == iterations
        input_df = senders if is_last else non_sink_edges
        if inflow is None:
            contributions = input_df.withColumn("inflow", lit(0.0))
            total_inflow = 0.0
        else:
            contributions = hot_senders.join(
                input_df, inflow.frame.toDF("sender", "inflow"), "left"
            )
            total_inflow = inflow.metrics["total"] or 0.0
        contributions = contributions.withColumn(
            "share", compute_score(base_score) / col("degree")
        )
        if is_last:
            # Join on the original node key, so edges into sinks need no copy with numeric IDs.
            contributions = lookup_join(
                edges, contributions.select("src", "share"), ["src"]
            )
        inflow_df = contributions.groupBy("dst").agg(F.sum("share").alias("inflow"))
        previous = inflow
        inflow = store(inflow_df, total=F.sum("inflow"))
        sink_mass = 1 - nodes.metrics["senders"] * base_score - damping * total_inflow
        base_score = (1 - damping + damping * sink_mass) / node_count
        if previous is not None:
            previous.drop()
    scored = nodes.frame.join(inflow.frame.toDF("node", "inflow"), "node", "left")
    return scored.select("node", compute_score(base_score).alias("score"))


def _assign_node_ids(pairs: DataFrame) -> ScratchTable:
    """Materialize each ``node`` with its out-degree (``degree``) and a numeric ID (``number``)."""
    endpoints = pairs.selectExpr(
        "stack(2, src, int(dst IS NOT NULL), dst, 0) AS (node, leaves)"
    )
    degrees = (
        endpoints.where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.sum("leaves").alias("degree"))
    )
    # Materializing the nodes keeps their IDs stable if tasks are retried later.
    return store(
        degrees.withColumn("number", monotonically_increasing_id()),
        senders=expr("count_if(degree > 0)"),
    )


def _index_non_sink_edges(edges: DataFrame, senders: DataFrame) -> DataFrame:
    """Return edges into non-sinks, with numeric endpoint IDs and the source's ``degree``."""
    receivers = senders.selectExpr("src AS dst", "sender AS receiver")
    sample = sample_for_skew(edges)
    src_indexed = lookup_join(edges, senders, ["src"], sample=sample).drop("src")
    indexed = lookup_join(src_indexed, receivers, ["dst"], sample=sample)
    return materialize(indexed.selectExpr("sender", "degree", "receiver AS dst"))
