"""Diff two versions of a collection of named items, such as a snapshot or a directory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from graphlake.operators.joins import many_to_many_join


def unpivot_versions(pairs: DataFrame) -> DataFrame:
    """Unpivot ``old`` and ``new`` into one row per non-null ``version``, flagged by ``is_new``."""
    unpivoted = pairs.selectExpr(
        "*", "stack(2, old, false, new, true) AS (version, is_new)"
    )
    return unpivoted.where("version IS NOT NULL")


def align_old_and_new(items: DataFrame, *keys: str) -> DataFrame:
    """Pivot ``item`` on ``is_new`` into ``old_item`` and ``new_item``, with one row per key."""
    return items.groupBy(*keys).agg(
        expr("any_value(IF(is_new, NULL, item), true) AS old_item"),
        expr("any_value(IF(is_new, item, NULL), true) AS new_item"),
    )


def diff_versions(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Return the items that differ for each distinct pair of ``old`` and ``new`` versions.

    ``items`` has ``version``, ``name`` and ``item``. The result has ``old``, ``new``, ``name``,
    ``old_item`` and ``new_item``; an item is null on the side where the name is missing. A version
    that is null or has no rows is treated as empty.
    """
    versions = unpivot_versions(pairs.select("old", "new").distinct())
    aligned = align_old_and_new(
        many_to_many_join(versions, items, ["version"]), "old", "new", "name"
    )
    return aligned.where("NOT old_item <=> new_item")
