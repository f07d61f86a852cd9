"""Commit history analysis: parents, generation numbers, release targets and fork families."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    collect_list,
    concat_ws,
    count,
    expr,
    least,
    lit,
    sort_array,
    struct,
)

from graphlake.functions.ids import node_id, pack_node_id, packed_node_kind, target_kind
from graphlake.graph.links import build_edges, origins, with_packed_endpoints
from graphlake.operators.blocks import BlockedGraph
from graphlake.operators.components import connected_components
from graphlake.operators.frames import union_all
from graphlake.operators.joins import lookup_join, prefilter_for_join, sample_for_skew
from graphlake.operators.pointers import follow_pointers
from graphlake.sources.tables import Archive
from graphlake.storage.scratch import materialize

# Commit types indexed by parent count: 0, 1, 2, and 3 or more.
COMMIT_TYPES = ["root", "regular", "merge", "octopus"]


def with_parents(archive: Archive) -> DataFrame:
    """Return each revision with its ordered ``parents``, ``shape`` and missing parent count."""
    revisions = archive.revisions.select("id", "directory").distinct()
    stored_revisions = revisions.selectExpr("id AS parent_id", "true AS is_stored")
    parents = (
        lookup_join(archive.revision_history, stored_revisions, ["parent_id"], "left")
        .distinct()
        .groupBy("id")
        .agg(
            sort_array(collect_list(struct("parent_rank", "parent_id"))).alias(
                "ranked"
            ),
            expr("count_if(is_stored IS NULL) AS missing"),
        )
    )
    parent_count = coalesce(array_size("ranked"), lit(0))
    return revisions.join(parents, "id", "left").select(
        "id",
        "directory",
        parent_count.cast("bigint").alias("parent_count"),
        concat_ws(",", "ranked.parent_id").alias("parents"),
        lit(COMMIT_TYPES)[least(parent_count, lit(len(COMMIT_TYPES) - 1))].alias(
            "shape"
        ),
        coalesce("missing", lit(0)).alias("missing_parents"),
    )


def compute_generation_numbers(archive: Archive) -> DataFrame:
    """Compute each revision's ``generation`` (greater than its parents') and first-parent root.

    Parents missing from the archive are ignored. Both values are null if a cycle is reachable.
    """
    revision_ids = archive.revisions.select("id").distinct()
    history = archive.revision_history
    skew_sample = sample_for_skew(archive.revision_history)
    for join_key in ("id", "parent_id"):
        history = lookup_join(
            history, revision_ids.toDF(join_key), [join_key], "semi", skew_sample
        )
    history = materialize(history.distinct())
    pointers = revision_ids.join(
        history.where("parent_rank = 0"), "id", "left"
    ).selectExpr("id AS node", "parent_id AS next", "id AS payload")
    layout = follow_pointers(pointers).selectExpr(
        "node", "coalesce(payload, '') AS root", "hops AS depth"
    )
    edges = history.selectExpr("id AS src", "parent_id AS dst", "parent_rank")
    graph = BlockedGraph(_layout_by_component(layout, edges), edges.drop("parent_rank"))
    return layout.join(graph.longest_paths(), "node", "left").selectExpr(
        "node AS id",
        "value AS generation",
        "IF(value IS NULL, NULL, root) AS first_parent_root",
    )


def _layout_by_component(layout: DataFrame, edges: DataFrame) -> DataFrame:
    """Group first-parent trees connected by merges, so that their edges stay in one block.

    Depths are normalized by the depth of their tree. If a component is too large for one block,
    parallel lines of development are then split at roughly the same point in time.
    """
    merge_edges = edges.where("parent_rank > 0")
    skew_sample = sample_for_skew(merge_edges)
    for endpoint in ("src", "dst"):
        roots = layout.select("node", "root").toDF(endpoint, f"{endpoint}_root")
        merge_edges = lookup_join(merge_edges, roots, [endpoint], sample=skew_sample)
    cross_tree_edges = merge_edges.selectExpr(
        "src_root AS src", "dst_root AS dst"
    ).where("src <> dst")
    components = connected_components(cross_tree_edges.distinct()).toDF(
        "root", "component"
    )
    trees = layout.groupBy("root").agg(F.max("depth").alias("deepest"))
    trees = trees.join(components, "root", "left")
    return materialize(
        lookup_join(layout, trees, ["root"]).selectExpr(
            "node",
            "coalesce(component, root) AS root",
            "depth / (deepest + 1) AS depth",
        )
    )


def resolve_release_targets(archive: Archive) -> DataFrame:
    """Resolve each release, through any nested releases, to its final target and root directory.

    ``outcome`` is ``resolved``, ``no_target``, ``dangling`` or ``cycle``.
    """
    releases = archive.releases.select("id", "target", "target_type").distinct()
    stored_releases = releases.selectExpr(
        "id AS target", "'release' AS target_type", "id AS next"
    )
    pointers = lookup_join(
        releases, stored_releases, ["target", "target_type"], "left"
    ).selectExpr("id AS node", "next", "struct(target, target_type) AS payload")
    is_resolved = "payload.target IS NOT NULL AND payload.target_type <> 'release'"
    final_targets = follow_pointers(pointers).selectExpr(
        "node AS id",
        f"CASE WHEN hops IS NULL THEN 'cycle' WHEN {is_resolved} THEN 'resolved'"
        " WHEN payload.target IS NULL THEN 'no_target' ELSE 'dangling' END AS outcome",
        f"IF({is_resolved}, payload.target, NULL) AS final_target",
        f"IF({is_resolved}, payload.target_type, NULL) AS final_type",
        f"IF({is_resolved}, int(hops + 1), NULL) AS hops",
    )
    target_ids = archive.releases.selectExpr("target AS final_target")
    roots = archive.revisions.selectExpr("id AS final_target", "directory")
    roots = prefilter_for_join(roots, target_ids, ["final_target"]).distinct()
    return lookup_join(final_targets, roots, ["final_target"], "left").selectExpr(
        *final_targets.columns,
        "CASE final_type WHEN 'directory' THEN final_target WHEN 'revision' THEN directory END"
        " AS root_directory",
    )


def find_fork_families(archive: Archive) -> DataFrame:
    """Group origins that share any history. Each ``family`` is identified by its minimum URL.

    Only branch, release and parent edges connect origins; shared files and empty snapshots do not.
    """
    branch_edges = archive.snapshot_branches.where(
        "target_type IN ('revision', 'release')"
    ).select(
        node_id("snp", "snapshot_id").alias("src"),
        node_id(target_kind("target_type"), "target").alias("dst"),
    )
    visit_edges = lookup_join(
        build_edges(archive, ["visit_statuses"]).select("src", "dst"),
        branch_edges.selectExpr("src AS dst").distinct(),
        ["dst"],
        "semi",
    )
    history_edges = build_edges(archive, ["releases", "revision_history"]).where(
        "dst_kind IN ('rel', 'rev')"
    )
    edges = union_all([visit_edges, branch_edges, history_edges.select("src", "dst")])
    components = connected_components(with_packed_endpoints(edges))
    origin_components = materialize(
        origins(archive)
        .withColumn("node", pack_node_id("node"))
        .join(components.where(packed_node_kind("node") == "ori"), "node", "left")
        .selectExpr("origin", "coalesce(component, node) AS component")
    )
    families = origin_components.groupBy("component").agg(
        F.min("origin").alias("family"), count("*").alias("family_size")
    )
    return lookup_join(origin_components, families, ["component"]).drop("component")
