"""Compare two releases per object to detect changed and missing rows before publishing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    expr,
    grouping,
    lit,
    sha2,
    when,
)

from graphlake.functions.ids import node_id, owner_hash
from graphlake.model import DATASET_TABLES, Table
from graphlake.operators.frames import union_all
from graphlake.operators.joins import sample_for_skew
from graphlake.session import run_concurrently
from graphlake.sources.tables import Archive

# These values can be very long, so they are hashed before the shuffle.
_LONG_COLUMNS = ("message", "raw_manifest")
_COUNT_PREDICATES = {
    "common_rows": "in_old AND in_new",
    "old_only_rows": "NOT in_new",
    "new_only_rows": "NOT in_old",
}
# Minimum number of sampled rows needed to estimate an owner's size.
_MIN_SAMPLED_ROWS = 5


def compare_releases(old: Archive, new: Archive) -> DataFrame:
    """Count the common, old-only and new-only distinct rows for each table and owner.

    ``changed_columns`` lists the columns that differ between old and new rows with the same
    identity key.
    """

    def compare(table: Table) -> DataFrame:
        return _compare_table(old[table.name], new[table.name], table)

    return union_all(run_concurrently(old.spark, compare, DATASET_TABLES.values()))


def _compare_table(old_df: DataFrame, new_df: DataFrame, table: Table) -> DataFrame:
    """Compare the old and new versions of one table.

    A single repartition by owner serves all three aggregations (by row, identity key and owner).
    Skewed owners are instead shuffled for each aggregation, which spreads them across all tasks.
    """
    tagged_dfs = [
        df.select(*table.columns, lit(is_new).alias("is_new"))
        for df, is_new in ((old_df, False), (new_df, True))
    ]
    digests = {name: sha2(name, 256) for name in table.columns if name in _LONG_COLUMNS}
    df = union_all(tagged_dfs).withColumns(digests)
    owner = owner_hash(table)
    skewed_owners = _find_skewed_owners(df, owner)
    if not skewed_owners:
        return _aggregate_by_owner(df.repartition(owner), table)
    is_skewed = when(owner.isNull(), None in skewed_owners).otherwise(
        owner.isin(skewed_owners - {None})
    )
    split_dfs = [df.where(~is_skewed).repartition(owner), df.where(is_skewed)]
    return union_all(_aggregate_by_owner(split_df, table) for split_df in split_dfs)


def _find_skewed_owners(df: DataFrame, owner: Column) -> set[str | None]:
    """Return the owners estimated by sampling to fill at least half an average shuffle partition.

    There are at most two per partition. The selection affects performance only, not results.
    """
    max_owners = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        sample_for_skew(df.select(owner.alias("owner")))
        .rollup("owner")
        .agg(count("*").alias("rows"), grouping("owner").alias("is_total"))
        .where(col("rows") >= _MIN_SAMPLED_ROWS)
        .orderBy(desc("is_total"), desc("rows"))
        .take(1 + max_owners)
    )
    return {
        row.owner
        for row in counts
        if not row.is_total and row.rows >= counts[0].rows / max_owners
    }


def _aggregate_by_owner(df: DataFrame, table: Table) -> DataFrame:
    value_columns = sorted(set(table.columns) - set(table.identity))
    # Spark uses sort aggregation for strings, so the groupings share a sort and need no hash tables.
    distinct_df = (
        df.withColumns(
            {"owner": owner_hash(table), "side": expr("IF(is_new, 'new', 'old')")}
        )
        .groupBy("owner", *table.identity, *value_columns)
        .agg(expr("max(side) = 'old' AS in_old"), expr("min(side) = 'new' AS in_new"))
    )
    # If a key is in both releases, any two distinct values imply that an old and a new row differ.
    changed_template = (
        "any(in_old) AND any(in_new) AND min(struct({0})) <> max(struct({0}))"
    )
    per_key_df = distinct_df.groupBy("owner", *table.identity).agg(
        *(
            expr(f"count_if({predicate}) AS {name}")
            for name, predicate in _COUNT_PREDICATES.items()
        ),
        *(
            when(expr(changed_template.format(name)), name).alias(name)
            for name in value_columns
        ),
    )
    per_owner_df = per_key_df.groupBy("owner").agg(
        *(F.sum(name).alias(name) for name in _COUNT_PREDICATES),
        concat_ws(",", *map(F.max, value_columns)).alias("changed_columns"),
    )
    return per_owner_df.select(
        lit(table.name).alias("table_name"),
        node_id(table.owner[0], "owner").alias("node_id"),
        *_COUNT_PREDICATES,
        "changed_columns",
    )
