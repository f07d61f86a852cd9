"""Tests for the graph jobs on small inputs with hand-computed expected results."""

from datetime import UTC, datetime

from graphlake.graph.aliases import build_alias_report, drop_review_branches
from graphlake.graph.history import find_fork_families, compute_generation_numbers
from graphlake.graph.links import build_labelled_edges
from graphlake.graph.queries import graph_node_rank
from graphlake.graph.reach import compute_takedown_cascade
from graphlake.graph.trees import compute_file_changes
from graphlake.model import DATASET_TABLES
from graphlake.sql import get_statement
from tests.builders import b64, digest, make_revision_row
from tests.comparing import assert_tables_equal, rows, run_sql

VISIT_DATE = datetime(2024, 1, 1, tzinfo=UTC)
FILE = 0o100644
EXECUTABLE = 0o100755
FOLDER = 0o40000


def make_visit_row(url: str, snapshot: str) -> tuple:
    return (url, 1, VISIT_DATE, "full", snapshot, "git")


def alias(name: bytes, target: bytes) -> tuple:
    return ("s", name, target.hex(), "alias")


BRANCHES = [
    ("s", b"refs/heads/main", "c1", "revision"),
    ("s", b"refs/pull/1", "c2", "revision"),
    alias(b"HEAD", b"refs/heads/main"),
    alias(b"refs/remotes/HEAD", b"HEAD"),
    alias(b"latest", b"refs/pull/1"),
    alias(b"gone", b"nowhere"),
    alias(b"loop", b"loop"),
    alias(b"to loop", b"loop"),
]


def test_alias_report_classifies_resolved_dangling_and_cyclic_aliases(frame):
    report_df = build_alias_report(
        frame(BRANCHES * 2, DATASET_TABLES["snapshot_branches"].schema)
    )
    assert rows(report_df.select("name", "outcome", "target", "hops")) == [
        (b"HEAD", "resolved", "c1", 1),
        (b"gone", "dangling", None, None),
        (b"latest", "resolved", "c2", 1),
        (b"loop", "cycle", None, None),
        (b"refs/remotes/HEAD", "resolved", "c1", 2),
        (b"to loop", "cycle", None, None),
    ]


def test_drop_review_branches_also_drops_their_aliases(frame):
    filtered_df = drop_review_branches(
        frame(BRANCHES, DATASET_TABLES["snapshot_branches"].schema)
    )
    assert {name for _, name, _, _ in set(BRANCHES) - set(rows(filtered_df))} == {
        b"refs/pull/1",
        b"latest",
    }


def test_directory_entry_type_determines_edge_target_type(archive):
    entries = [
        ("d", b"a file", "file", "t", FILE),
        ("d", b"folder", "dir", "t", FOLDER),
        ("d", b"module", "rev", "t", 0o160000),
        ("d", b"other", "pipe", "t", 0),
    ]
    assert rows(build_labelled_edges(archive(directory_entries=entries))) == [
        ("arc:1:dir:d", "arc:1:cnt:t", b64(b"a file"), 33188),
        ("arc:1:dir:d", "arc:1:dir:t", b64(b"folder"), 16384),
        ("arc:1:dir:d", "arc:1:rev:t", b64(b"module"), 57344),
    ]


def test_generation_uses_longest_path_and_root_uses_first_parent(archive):
    history = [("merge", "a", 0), ("merge", "c", 1), ("c", "b", 0), ("b", "missing", 0)]
    history += [("loop", "loop", 1), ("loop", "a", 0)]
    revisions = [make_revision_row(name) for name in ("a", "b", "c", "loop", "merge")]
    assert rows(
        compute_generation_numbers(
            archive(revisions=revisions, revision_history=history)
        )
    ) == [
        ("a", 1, "a"),
        ("b", 1, "b"),
        ("c", 2, "b"),
        ("loop", None, None),
        ("merge", 3, "a"),
    ]


def test_fork_families_group_by_shared_history_not_empty_snapshots(archive):
    dataset = archive(
        visit_statuses=[
            make_visit_row("b", "s1"),
            make_visit_row("a", "s2"),
            make_visit_row("x", "empty"),
            make_visit_row("y", "empty"),
        ],
        snapshot_branches=[
            ("s1", b"main", "c1", "revision"),
            ("s2", b"main", "c2", "revision"),
        ],
        revision_history=[("c1", "base", 0), ("c2", "own", 0), ("c2", "base", 1)],
    )
    assert rows(find_fork_families(dataset)) == [
        ("a", "a", 2),
        ("b", "a", 2),
        ("x", "x", 1),
        ("y", "y", 1),
    ]


def test_takedown_cascade_excludes_nodes_reachable_from_other_origins(archive, frame):
    dataset = archive(
        visit_statuses=[
            make_visit_row("upstream", "s1"),
            make_visit_row("old fork", "s2"),
        ],
        snapshot_branches=[
            ("s1", b"main", "c4", "revision"),
            ("s2", b"main", "c1", "revision"),
        ],
        revision_history=[
            ("c4", "c3", 0),
            ("c3", "c2", 0),
            ("c2", "c1", 0),
            ("c1", "c0", 0),
        ],
    )
    masked_df = frame([("arc:1:rev:c3",), ("arc:1:rev:unknown",)], "line string")
    assert rows(compute_takedown_cascade(dataset, masked_df)) == [
        ("arc:1:rev:c2", False),
        ("arc:1:rev:c3", True),
    ]


def test_file_changes_are_detected_in_identical_subtree_with_cycle(
    archive, as_if_large
):
    entries = [
        ("old", b"edited", "file", "v1", FILE),
        ("old", b"script", "file", "sh", FILE),
        ("old", b"same", "dir", "shared", FOLDER),
        ("new", b"edited", "file", "v2", FILE),
        ("new", b"script", "file", "sh", EXECUTABLE),
        ("new", b"same", "dir", "shared", FOLDER),
        ("shared", b"back", "dir", "old", FOLDER),
    ]
    dataset = archive(
        directory_entries=entries,
        revisions=[
            make_revision_row("parent", directory="old"),
            make_revision_row("child", directory="new"),
        ],
        revision_history=[("child", "parent", 0), ("parent", "missing", 0)],
    )
    assert rows(compute_file_changes(dataset)) == [
        ("child", b"edited", "modified", "v1", "v2"),
        ("child", b"same/back/edited", "added", None, "v1"),
        ("child", b"same/back/script", "added", None, "sh"),
        ("child", b"script", "mode", "sh", "sh"),
    ]


def test_node_rank_bounds_scratch_bytes_per_file_edge(spark, data_dir, scratch_sizes):
    entries = [
        (digest(n // 10), b"%d" % n, "file", digest(n), FILE) for n in range(6000)
    ]
    # Synthetic IDs that are not 40 lowercase hex digits must also work as node IDs.
    entries += [
        ("top", b"a", "dir", digest(0), FOLDER),
        ("top", b"b", "file", "AB" * 20, FILE),
    ]
    data_path = data_dir(directory_entries=entries)
    assert_tables_equal(
        graph_node_rank(spark, data_path),
        run_sql(data_path, get_statement("graph_node_rank")),
    )
    assert 0 < sum(scratch_sizes) < 130 * len(entries)
