"""The current state of each origin: its latest full snapshot and default branch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from graphlake.graph.aliases import with_resolved_targets
from graphlake.graph.history import resolve_release_targets
from graphlake.operators.joins import lookup_join, prefilter_for_join
from graphlake.sources.tables import Archive
from graphlake.storage.scratch import materialize

DEFAULT_BRANCH = b"HEAD"


def full_visits(visit_statuses: DataFrame) -> DataFrame:
    """Keep the statuses of full visits that have a snapshot."""
    return visit_statuses.where("status = 'full' AND snapshot IS NOT NULL").drop(
        "status"
    )


def get_origin_heads(archive: Archive) -> DataFrame:
    """Return each origin's latest full visit and its snapshot's resolved ``HEAD``, if any."""
    latest_visits = materialize(
        full_visits(archive.visit_statuses)
        .groupBy("origin")
        .agg(F.max(struct("date", "visit", "snapshot")).alias("latest"))
        .selectExpr("origin", "latest.date AS visited_at", "latest.snapshot")
    )
    branches = archive.snapshot_branches
    default_branches = branches.where(col("name") == lit(DEFAULT_BRANCH)).distinct()
    heads = with_resolved_targets(branches, default_branches).selectExpr(
        "snapshot_id AS snapshot",
        "end.name AS head_name",
        "end.target AS head_target",
        "end.target_type AS head_type",
    )
    joined = lookup_join(latest_visits, heads, ["snapshot"], "left")
    return materialize(
        joined.select(*latest_visits.columns, "head_name", "head_target", "head_type")
    )


def get_head_revisions(archive: Archive) -> DataFrame:
    """Return :func:`get_origin_heads` plus ``committed_at``, set if the head is a stored revision."""
    heads = get_origin_heads(archive)
    commit_dates = archive.revisions.selectExpr(
        "id AS head_target", "'revision' AS head_type", "committer_date AS committed_at"
    )
    commit_dates = prefilter_for_join(commit_dates, heads, ["head_target"]).distinct()
    joined = lookup_join(heads, commit_dates, ["head_target", "head_type"], "left")
    return joined.select(*heads.columns, "committed_at")


def get_head_root_directories(archive: Archive) -> DataFrame:
    """Return the ``root`` directory of each ``origin`` whose head resolves to a source tree."""
    heads = get_origin_heads(archive)
    revision_roots = archive.revisions.selectExpr(
        "id AS head_target", "'revision' AS head_type", "directory AS root"
    )
    release_roots = resolve_release_targets(archive).selectExpr(
        "id", "'release'", "root_directory"
    )
    roots = (
        prefilter_for_join(revision_roots, heads, ["head_target"])
        .distinct()
        .union(release_roots)
    )
    return (
        lookup_join(heads, roots, ["head_target", "head_type"], "left")
        .selectExpr("origin", "IF(head_type = 'directory', head_target, root) AS root")
        .where("root IS NOT NULL")
    )
