"""Aggregate values over each node's descendants in a graph with shared subtrees."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, expr, lit, struct, when

from graphlake.operators.frames import union_all
from graphlake.operators.joins import lookup_join
from graphlake.storage.scratch import store


def roll_up(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Sum each node's own values and those of all its descendants.

    ``nodes`` has one row per ``node`` and any number of bigint value columns. ``edges`` links
    ``src`` to a child ``dst``; duplicate edges each count, and a child without a row is treated as
    empty. The result has ``node``, the totals, and ``depth``, which is 1 for a leaf. The totals and
    depth are null for a node that can reach a cycle, and a total is null if it overflows.

    A node's total is represented as a partial sum plus one *term* per unresolved child. Each pass
    substitutes every child that has at most one term itself. This resolves the leaves and halves
    all non-branching paths at the same time, and never grows the table.
    """
    value_columns = [name for name in nodes.columns if name != "node"]
    terms = edges.groupBy(col("src").alias("node"), col("dst").alias("child")).agg(
        count("*").alias("times")
    )
    state = union_all([nodes, terms]).withColumn("depth", lit(1))
    current = store(state, terms=count("child"))
    prev_term_count = None
    while current.metrics["terms"] not in (0, prev_term_count):
        previous = current
        prev_term_count = current.metrics["terms"]
        current = store(
            _substitute_child_terms(previous.frame, value_columns), terms=count("child")
        )
        previous.drop()
    if not current.metrics["terms"]:
        return current.frame.select("node", *value_columns, "depth")
    return _summarize_nodes(current.frame, value_columns).selectExpr(
        "node",
        *(
            f"IF(terms = 0, known.{name}, NULL) AS {name}"
            for name in (*value_columns, "depth")
        ),
    )


def find_nodes_reaching_cycles(edges: DataFrame) -> DataFrame:
    """Return every source ``node`` in ``edges`` from which a cycle is reachable."""
    sources = edges.select(col("src").alias("node")).distinct()
    return roll_up(sources, edges).where("depth IS NULL").select("node")


def _summarize_nodes(state: DataFrame, value_columns: list[str]) -> DataFrame:
    """Return each node's partial sums (``known``), count of pending ``terms``, and one ``term``."""
    is_term = col("child").isNotNull()
    return state.groupBy("node").agg(
        count("child").alias("terms"),
        F.max(when(~is_term, struct(*value_columns, "depth"))).alias("known"),
        F.max(when(is_term, struct("child", "times", "depth"))).alias("term"),
    )


def _substitute_child_terms(state: DataFrame, value_columns: list[str]) -> DataFrame:
    children = _summarize_nodes(state, value_columns).withColumnRenamed("node", "child")
    joined = lookup_join(state.where("child IS NOT NULL"), children, ["child"])
    # Keep a term whose child still has multiple terms. Replace any other with the child's partial
    # sums and its remaining term, if it has one.
    parts_sql = (
        "CASE terms WHEN 0 THEN array('known') WHEN 1 THEN array('known', 'term') END"
    )
    substituted = joined.withColumn("part", explode_outer(expr(parts_sql))).selectExpr(
        "node",
        "CASE part WHEN 'known' THEN NULL WHEN 'term' THEN term.child ELSE child END AS child",
        "IF(part = 'term', try_multiply(times, term.times), times) AS times",
        "try_add(depth, CASE part WHEN 'known' THEN known.depth WHEN 'term' THEN term.depth"
        " ELSE 0 END) AS depth",
        *(
            f"IF(known.{n} = 0, 0, try_multiply(times, known.{n})) AS {n}"
            for n in value_columns
        ),
    )
    return (
        state.where("child IS NULL")
        .unionByName(substituted)
        .groupBy("node", "child")
        .agg(
            F.max("depth").alias("depth"), *map(_checked_sum, ("times", *value_columns))
        )
    )


def _checked_sum(name: str) -> Column:
    """Sum a column, returning null on overflow or if any input is null from an earlier overflow."""
    return expr(f"IF(count({name}) = count(*), try_sum({name}), NULL) AS {name}")
