"""Commit provenance: submodule providers, first releases and fork divergence."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from graphlake.functions.dates import EPOCH
from graphlake.functions.ids import node_hash, node_id, node_kind
from graphlake.graph.edge_index import EdgeIndex
from graphlake.graph.heads import get_head_root_directories, get_origin_heads
from graphlake.graph.history import find_fork_families, resolve_release_targets
from graphlake.graph.links import HISTORY_TABLES, build_edges
from graphlake.graph.origin_history import RevisionHistories
from graphlake.graph.reach import ReachabilityIndex, partition_history_graph
from graphlake.graph.trees import list_trees
from graphlake.operators.joins import many_to_many_join, lookup_join
from graphlake.operators.ordering import with_position
from graphlake.operators.traversal import propagate_min
from graphlake.sources.tables import Archive
from graphlake.storage.scratch import materialize


def find_submodule_providers(archive: Archive) -> DataFrame:
    """For each submodule at an origin's head, count the origins whose history contains its commit.

    ``first_provider`` is the origin in which the commit was seen first.
    """
    submodules = materialize(
        list_trees(archive, get_head_root_directories(archive), "rev").selectExpr(
            "origin", "path", "sha1_git AS revision_id"
        )
    )
    pinned_revisions = submodules.select(
        "revision_id", node_id("rev", "revision_id").alias("node")
    ).distinct()
    history_edges = build_edges(archive, HISTORY_TABLES, with_aliases=False).where(
        "dst_kind <> 'dir'"
    )
    snapshots = (
        ReachabilityIndex(history_edges)
        .backward(pinned_revisions)
        .where(node_kind("chain") == "snp")
    )
    snapshots = materialize(
        snapshots.select("revision_id", node_hash("chain").alias("snapshot"))
    )
    first_seen = archive.visit_statuses.groupBy("snapshot", "origin").agg(
        F.min("date").alias("date")
    )
    providers = (
        many_to_many_join(snapshots, materialize(first_seen), ["snapshot"])
        .groupBy("revision_id", "origin")
        .agg(F.min("date").alias("date"))
        .groupBy("revision_id")
        .agg(
            count("*").alias("n"),
            expr("min(struct(date, origin)).origin AS first_provider"),
        )
    )
    return lookup_join(submodules, providers, ["revision_id"], "left").selectExpr(
        *submodules.columns, "coalesce(n, 0) AS provider_count", "first_provider"
    )


def find_first_releases(archive: Archive) -> DataFrame:
    """Find the earliest release containing each revision, ignoring dates up to the Unix epoch.

    Releases are ranked by date and id, and each revision propagates its lowest rank to its parents.
    """
    dated_releases = archive.releases.where(col("date") > lit(EPOCH)).select(
        "id", "name", "date"
    )
    targets = (
        resolve_release_targets(archive)
        .where("final_type = 'revision'")
        .select("id", "final_target")
    )
    ranked = with_position(
        materialize(dated_releases.distinct().join(targets, "id")), ["date", "id"]
    )
    ranked = ranked.withColumn("value", col("position").cast("int"))

    parent_edges = build_edges(archive, ["revision_history"])
    get_blocked_graph = cache(lambda: partition_history_graph(parent_edges))
    min_ranks = propagate_min(
        ranked.select(node_id("rev", "final_target").alias("node"), "value"),
        EdgeIndex(parent_edges),
        offer=col("value"),
        leap=lambda frontier: get_blocked_graph().distances_within_blocks(
            frontier, edge_length=0
        ),
    )
    min_ranks = materialize(min_ranks.select(node_hash("node").alias("id"), "value"))
    releases = ranked.select("value", "id", "name", "date")
    releases = releases.toDF("value", "release_id", "release_name", "released_at")
    first_releases = lookup_join(min_ranks, releases, ["value"]).drop("value")
    return archive.revisions.select("id").distinct().join(first_releases, "id", "left")


def compute_fork_divergence(archive: Archive) -> DataFrame:
    """Count each fork's ``ahead``, ``behind`` and ``shared`` commits relative to its ``upstream``.

    The upstream is the family's earliest archived origin with a head revision. All three counts
    are derived from the sizes of the fork's history, the upstream's history and their union.
    """
    first_seen = archive.visit_statuses.groupBy("origin").agg(
        F.min("date").alias("since")
    )
    heads = get_origin_heads(archive).where("head_type = 'revision'")
    members = materialize(
        heads.selectExpr("origin", "head_target AS head")
        .join(first_seen, "origin")
        .join(find_fork_families(archive).drop("family_size"), "origin")
    )
    upstreams = members.groupBy("family").agg(
        expr("min(struct(since, origin, head)) AS first")
    )
    forks = materialize(
        lookup_join(members, upstreams, ["family"])
        .where("origin <> first.origin")
        .selectExpr(
            "origin",
            "first.origin AS upstream",
            "stack(3, 'own', array(head), 'theirs', array(first.head),"
            " 'both', array_distinct(array(head, first.head))) AS (side, history)",
        )
    )
    seeds = forks.select("history", explode("history").alias("head")).distinct()
    seeds = materialize(seeds.select("history", node_id("rev", "head").alias("node")))
    return (
        lookup_join(forks, RevisionHistories(archive, seeds).lengths(), ["history"])
        .groupBy("origin", "upstream")
        .pivot("side", ["own", "theirs", "both"])
        .max("length")
        .selectExpr(
            "origin",
            "upstream",
            "`both` - theirs AS ahead",
            "`both` - own AS behind",
            "own + theirs - `both` AS shared",
        )
    )
