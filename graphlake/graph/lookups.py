"""Look up nodes, origins and people from input lists.

Lists are matched against the raw table columns before any columns are derived. This lets a short
list be pushed down to the scan, where bloom filters skip most of the data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, max_by, when

from graphlake.functions.binary import pseudonymize_fullname
from graphlake.functions.branches import ALIAS
from graphlake.functions.ids import is_node_id, node_hash, owner_hash
from graphlake.graph.links import TARGET_COLUMNS, build_edges, owners
from graphlake.model import Table
from graphlake.operators.frames import union_all
from graphlake.operators.joins import lookup_join, prefilter_for_join
from graphlake.operators.key_sets import KeySet
from graphlake.sources.tables import Archive
from graphlake.storage.scratch import materialize

# Maps each contributor role to its (table, person column, date column).
PERSON_ROLES = {
    "revision_author": ("revisions", "author", "date"),
    "revision_committer": ("revisions", "committer", "committer_date"),
    "release_author": ("releases", "author", "date"),
}


def check_node_presence(archive: Archive, node_ids: DataFrame) -> DataFrame:
    """Return a ``verdict`` for each distinct input line: ``invalid``, ``present`` or ``absent``."""
    matches = owners(_filter_by_owner_hash(archive, node_ids)).selectExpr(
        "node_id AS line", "true AS found"
    )
    verdict = when(~is_node_id("line"), "invalid").when(col("found"), "present")
    return (
        node_ids.distinct()
        .join(matches.distinct(), "line", "left")
        .select("line", verdict.otherwise("absent").alias("verdict"))
    )


def get_successors(archive: Archive, node_ids: DataFrame) -> DataFrame:
    """Return each direct ``successor`` of each listed ``node_id``, with the edge ``name``."""
    edges = build_edges(_filter_by_owner_hash(archive, node_ids))
    return _filter_by_node_ids(
        edges.selectExpr("src AS node_id", "dst AS successor", "name"), node_ids
    )


def get_predecessors(archive: Archive, node_ids: DataFrame) -> DataFrame:
    """Return each direct ``predecessor`` of each listed ``node_id``, with the edge ``name``."""
    hashes = KeySet(node_ids.select(node_hash("line")))

    def filter_by_target_hash(table: Table, df: DataFrame) -> DataFrame:
        matches = hashes.keep(df, col(TARGET_COLUMNS[table.name]))
        if table.name != "snapshot_branches":
            return matches
        aliases = df.where(col("target_type") == ALIAS)
        return matches.union(
            KeySet(matches.select("snapshot_id")).keep(aliases, col("snapshot_id"))
        )

    edges = build_edges(archive.map(filter_by_target_hash))
    return _filter_by_node_ids(
        edges.selectExpr("dst AS node_id", "src AS predecessor", "name"), node_ids
    )


def find_external_references(archive: Archive, node_ids: DataFrame) -> DataFrame:
    """Return each ``node_id`` that the listed nodes reference but that is not itself listed.

    ``referrer_count`` is the number of listed nodes that reference it, and ``stored`` indicates
    whether it exists in the dataset.
    """
    listed_ids = KeySet(node_ids)
    edges = build_edges(archive, with_aliases=False).select("src", "dst")
    targets = materialize(
        listed_ids.keep(edges, col("src"))
        .groupBy(col("dst").alias("node_id"))
        .agg(count_distinct("src").alias("referrer_count"))
    )
    stored_nodes = prefilter_for_join(owners(archive), targets, ["node_id"]).distinct()
    return (
        listed_ids.remove(targets, col("node_id"))
        .join(stored_nodes, "node_id", "left")
        .selectExpr("node_id", "referrer_count", "kind IS NOT NULL AS stored")
    )


def get_origin_visits(visit_statuses: DataFrame, urls: DataFrame) -> DataFrame:
    """Aggregate the statuses of the listed origins into one row per visit."""

    def latest_non_null(column: str) -> Column:
        return expr(
            f"max_by({column}, date) FILTER (WHERE {column} IS NOT NULL) AS {column}"
        )

    statuses = KeySet(urls).keep(visit_statuses, col("origin")).distinct()
    return statuses.groupBy("origin", "visit").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").alias("status_count"),
        max_by("status", "date").alias("last_status"),
        latest_non_null("snapshot"),
        latest_non_null("type"),
    )


def get_person_contributions(archive: Archive, fullnames: DataFrame) -> DataFrame:
    """Return the revisions and releases of the listed people, matched by pseudonym."""
    people = (
        fullnames.toDF("fullname")
        .distinct()
        .withColumn("person", pseudonymize_fullname("fullname"))
    )
    pseudonyms = KeySet(people.select("person"))
    contributions = union_all(
        pseudonyms.keep(
            archive[table].select("id", person_col, date_col), col(person_col)
        ).selectExpr(
            f"{person_col} AS person", f"'{role}' AS role", "id", f"{date_col} AS date"
        )
        for role, (table, person_col, date_col) in PERSON_ROLES.items()
    )
    return lookup_join(contributions.distinct(), people, ["person"]).select(
        "fullname", "role", "id", "date"
    )


def _filter_by_owner_hash(archive: Archive, node_ids: DataFrame) -> Archive:
    """Filter each table to the rows whose owner hash is listed, regardless of node kind."""
    hashes = KeySet(node_ids.select(node_hash("line")))
    return archive.map(lambda table, df: hashes.keep(df, owner_hash(table)))


def _filter_by_node_ids(neighbors: DataFrame, node_ids: DataFrame) -> DataFrame:
    return KeySet(node_ids).keep(neighbors, col("node_id")).distinct()
