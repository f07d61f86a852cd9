"""Resolve alias branches, such as ``HEAD``, to their final target branches.

An alias's target is the hex-encoded name of another branch in the same snapshot. Aliases can be
chained, dangling or cyclic. They are resolved transitively; any other branch resolves to itself.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from graphlake.functions.binary import to_hex
from graphlake.functions.branches import ALIAS, is_review_branch_name
from graphlake.operators.frames import union_all
from graphlake.operators.joins import lookup_join, prefilter_for_join
from graphlake.operators.pointers import follow_pointers

_IS_ALIAS = f"target_type = '{ALIAS}'"


def with_resolved_targets(
    branches: DataFrame, subset: DataFrame | None = None
) -> DataFrame:
    """Add ``end``, a struct of the resolved branch's ``name``, ``target`` and ``target_type``.

    ``end`` is null for unresolvable aliases. Returns all rows of ``branches``, or only those in
    ``subset`` if given.
    """
    subset = branches if subset is None else subset
    non_aliases = subset.where(f"NOT {_IS_ALIAS}").withColumn("end", _branch_struct())
    resolved_aliases = _resolve_aliases(subset.where(_IS_ALIAS), branches).drop(
        "outcome", "hops"
    )
    return union_all([non_aliases, resolved_aliases])


def build_alias_report(branches: DataFrame) -> DataFrame:
    """Report each alias's ``outcome`` (dangling, cycle or resolved), final branch and hop count."""
    return _resolve_aliases(branches.where(_IS_ALIAS).distinct(), branches).selectExpr(
        "snapshot_id",
        "name",
        "outcome",
        "end.name AS end_name",
        "end.target",
        "end.target_type",
        "int(hops) AS hops",
    )


def drop_review_branches(branches: DataFrame) -> DataFrame:
    """Drop branches that resolve to a review branch (e.g. a pull request); keep broken aliases."""
    return (
        with_resolved_targets(branches)
        .where(~is_review_branch_name(col("end.name")))
        .select(*branches.columns)
    )


def _branch_struct() -> Column:
    return struct("name", "target", "target_type")


def _resolve_aliases(aliases: DataFrame, branches: DataFrame) -> DataFrame:
    resolved_targets = follow_pointers(_build_alias_pointers(branches)).selectExpr(
        "node.snapshot_id",
        "node.name_hex AS target",
        "payload AS end",
        "CASE WHEN hops IS NULL THEN 'cycle' WHEN payload IS NULL THEN 'dangling'"
        " ELSE 'resolved' END AS outcome",
        "IF(payload IS NULL, NULL, hops + 1) AS hops",
    )
    return lookup_join(aliases, resolved_targets, ["snapshot_id", "target"])


def _build_alias_pointers(branches: DataFrame) -> DataFrame:
    """Build one pointer per alias target. A missing branch is a terminal node with null payload."""
    join_keys = ["snapshot_id", "name_hex"]
    alias_targets = (
        branches.where(_IS_ALIAS).select("snapshot_id", "target").toDF(*join_keys)
    )
    keyed_branches = branches.select(
        "snapshot_id", to_hex("name"), _branch_struct()
    ).toDF(*join_keys, "branch")
    return (
        union_all(
            [
                prefilter_for_join(keyed_branches, alias_targets, join_keys),
                alias_targets,
            ]
        )
        .groupBy(*join_keys)
        .agg(
            expr("any_value(branch, true) AS branch"),
            expr("any(branch IS NULL) AS is_named"),
        )
        .where("is_named")
        .selectExpr(
            "struct(snapshot_id, name_hex) AS node",
            f"IF(branch.{_IS_ALIAS}, struct(snapshot_id, branch.target AS name_hex), NULL) AS next",
            "branch AS payload",
        )
    )
