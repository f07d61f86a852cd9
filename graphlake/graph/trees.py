"""Source tree analysis: directory sizes, file listings and diffs between commits.

Traversals use only the ``dir`` entries. The far more numerous ``file`` entries are joined once,
after the traversal. Submodules are never traversed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from graphlake.functions import MAX_BIGINT
from graphlake.functions.dates import EPOCH
from graphlake.graph.heads import get_head_root_directories
from graphlake.operators.diff import diff_versions, align_old_and_new, unpivot_versions
from graphlake.operators.joins import (
    EdgeTable,
    many_to_many_join,
    lookup_join,
    prefilter_for_join,
    sample_for_skew,
)
from graphlake.operators.rollup import find_nodes_reaching_cycles, roll_up
from graphlake.operators.traversal import propagate_min, expand_recursively
from graphlake.sources.tables import Archive
from graphlake.storage.scratch import materialize, store

# Sentinel for the side of a diff that has no directory. It never matches a real directory id.
_NO_DIRECTORY = "none"


def compute_directory_sizes(archive: Archive) -> DataFrame:
    """Return each directory's recursive file count, bytes and depth, or null if it reaches a cycle.

    Subtrees referenced many times can overflow 64 bits. Such totals are capped at ``MAX_BIGINT``.
    """
    lengths = archive.file_contents.selectExpr(
        "sha1_git AS target", "length"
    ).distinct()
    direct_totals = (
        lookup_join(
            archive.directory_entries.drop("perms"), lengths, ["target"], "left"
        )
        .selectExpr(
            "directory_id AS node",
            "name",
            "IF(type = 'file', nvl(length, 0), NULL) AS size",
        )
        .distinct()
        .groupBy("node")
        .agg(
            count("size").alias("file_count"),
            expr("try_sum(nvl(size, 0)) AS total_bytes"),
        )
    )
    subtrees = _entries(archive, "dir").drop("perms").distinct()
    totals = roll_up(direct_totals, subtrees).withColumnRenamed("node", "directory_id")
    overflow_cap = when(col("depth").isNotNull(), MAX_BIGINT)
    return totals.withColumns(
        {n: coalesce(n, overflow_cap) for n in ("file_count", "total_bytes")}
    )


def find_first_appearances(archive: Archive) -> DataFrame:
    """Return the earliest revision containing each file, ignoring dates at or before the epoch."""
    roots = archive.revisions.where(col("committer_date") > lit(EPOCH)).selectExpr(
        "directory AS node", "struct(committer_date, id) AS value"
    )
    subtrees = materialize(_entries(archive, "dir").select("src", "dst").distinct())
    earliest = propagate_min(roots, subtrees, offer=col("value"))
    file_entries = _entries(archive, "file").selectExpr(
        "src AS node", "dst AS sha1_git"
    )
    return (
        lookup_join(file_entries, earliest, ["node"])
        .groupBy("sha1_git")
        .agg(F.min("value").alias("first"))
        .selectExpr(
            "sha1_git", "first.id AS revision_id", "first.committer_date AS first_date"
        )
    )


def list_trees(
    archive: Archive, roots: DataFrame, entry_type: str = "file"
) -> DataFrame:
    """Expand each row of ``roots`` into one row per file under its ``root``.

    Adds ``path``, ``sha1_git`` and ``perms``. A tree shared by many rows is traversed once. To
    break cycles, a directory is skipped if it is already on the current path.
    With ``entry_type="rev"``, submodules are listed instead of files.
    """

    def descend(frontier: DataFrame, subtrees: EdgeTable) -> DataFrame:
        children = subtrees.leaving(frontier).where("NOT array_contains(trail, dst)")
        return children.selectExpr(
            "root",
            "dst AS src",
            "concat(prefix, name, binary('/')) AS prefix",
            "array_append(trail, dst) AS trail",
        )

    roots = materialize(roots)
    seeds = roots.select("root").distinct()
    seeds = seeds.selectExpr(
        "root", "root AS src", "binary('') AS prefix", "array(root) AS trail"
    )
    subtrees = materialize(_entries(archive, "dir").drop("perms").distinct())
    dir_paths = expand_recursively(seeds, subtrees, descend).drop("trail")
    directories = materialize(many_to_many_join(roots, dir_paths, ["root"]))
    files = prefilter_for_join(_entries(archive, entry_type), dir_paths, ["src"])
    reachable_files = lookup_join(
        files, dir_paths.select("src").distinct(), ["src"], "semi"
    )
    return many_to_many_join(
        directories, materialize(reachable_files.distinct()), ["src"]
    ).selectExpr(
        *roots.columns, "concat(prefix, name) AS path", "dst AS sha1_git", "perms"
    )


def list_head_files(archive: Archive) -> DataFrame:
    """List every file path at the head of each origin."""
    return list_trees(archive, get_head_root_directories(archive)).drop("root")


def compute_file_changes(archive: Archive) -> DataFrame:
    """Return the files each revision added, removed or changed relative to its first parent.

    Both trees are traversed together and identical subtrees are pruned, so the cost scales with
    the size of the diff rather than the size of the trees.
    """
    dir_pairs = materialize(
        expand_recursively(
            _get_root_tree_pairs(archive),
            _get_subtrees_with_cycle_flag(archive),
            _expand_tree_pairs,
        )
        .where("NOT old <=> new")
        .select("revision_id", "names", "old", "new")
        .fillna(_NO_DIRECTORY, ["old", "new"])
    )
    files = _entries(archive, "file").selectExpr(
        "src AS version", "name", "struct(dst, perms) AS item"
    )
    changed_files = materialize(diff_versions(dir_pairs, files))
    return many_to_many_join(dir_pairs, changed_files, ["old", "new"]).selectExpr(
        "revision_id",
        "binary(concat_ws('/', names, string(name))) AS path",
        "CASE WHEN old_item IS NULL THEN 'added' WHEN new_item IS NULL THEN 'removed'"
        " WHEN old_item.dst <> new_item.dst THEN 'modified' ELSE 'mode' END AS change",
        "old_item.dst AS old_target",
        "new_item.dst AS new_target",
    )


def _entries(archive: Archive, entry_type: str) -> DataFrame:
    entries = archive.directory_entries.where(col("type") == entry_type)
    return entries.selectExpr("directory_id AS src", "name", "target AS dst", "perms")


def _get_root_tree_pairs(archive: Archive) -> DataFrame:
    """Pair each revision's root with its first parent's, skipping dangling parent references."""
    roots = archive.revisions.select("id", "directory").distinct()
    first_parents = archive.revision_history.where("parent_rank = 0").drop(
        "parent_rank"
    )
    parent_roots = lookup_join(
        first_parents.distinct(),
        roots.toDF("parent_id", "old"),
        ["parent_id"],
        "left",
        sample_for_skew(first_parents),
    )
    return (
        roots.join(parent_roots, "id", "left")
        .where("(parent_id IS NULL OR old IS NOT NULL) AND NOT old <=> directory")
        .selectExpr(
            "id AS revision_id",
            "CAST(array() AS array<string>) AS names",
            "old",
            "directory AS new",
            "array_compact(array(old)) AS old_trail",
            "array(directory) AS new_trail",
        )
    )


def _get_subtrees_with_cycle_flag(archive: Archive) -> DataFrame:
    """Return the ``dir`` entries, flagging those whose target can reach a cycle."""
    subtrees = materialize(_entries(archive, "dir").drop("perms").distinct())
    cycle_flags = store(
        find_nodes_reaching_cycles(subtrees).selectExpr("node AS dst", "true AS loops")
    )
    if cycle_flags.rows:
        subtrees = materialize(
            lookup_join(subtrees, cycle_flags.frame, ["dst"], "left")
        )
    reaches_cycle = "loops IS NOT NULL" if cycle_flags.rows else "false"
    return subtrees.selectExpr(
        "src", "name", f"struct(dst, {reaches_cycle} AS loops) AS item"
    )


def _expand_tree_pairs(pairs: DataFrame, subtrees: EdgeTable) -> DataFrame:
    """Expand each directory pair into the pairs of immediate subdirectories that may differ.

    The trail columns track the ancestors that a cycle could lead back to. An identical subtree can
    yield different files on the two sides only if it reaches a cycle, because each side's
    ancestors may break the cycle at a different point.
    """
    is_ancestor = "array_contains(IF(is_new, new_trail, old_trail), item.dst)"
    sides = unpivot_versions(pairs).withColumnRenamed("version", "src")
    children = subtrees.leaving(sides).where(f"NOT {is_ancestor}")

    def extend_ancestors(side: str) -> Column:
        extended = f"array_append({side}_trail, {side}_item.dst)"
        return expr(f"IF({side}_item.loops, {extended}, {side}_trail) AS {side}_trail")

    return (
        align_old_and_new(
            children, "revision_id", "names", "old_trail", "new_trail", "name"
        )
        .where("NOT old_item <=> new_item OR new_item.loops")
        .select(
            "revision_id",
            expr("array_append(names, string(name)) AS names"),
            col("old_item.dst").alias("old"),
            col("new_item.dst").alias("new"),
            extend_ancestors("old"),
            extend_ancestors("new"),
        )
    )
