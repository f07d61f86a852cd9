"""Test queries against hand-computed results on small inputs. All names and URLs are fictional."""

from datetime import UTC, datetime

import pytest

from graphlake.graph import queries as graph
from graphlake.journal import queries as journal
from graphlake.studies import queries as studies
from tests import builders as b
from tests.builders import digest, node, make_revision_row, write_tables
from tests.comparing import rows


def year(year_number: int) -> datetime:
    return datetime(year_number, 6, 1, tzinfo=UTC)


def make_release_row(
    name: str, target: str, target_type: str, date: datetime | None
) -> tuple:
    return (
        digest(name),
        name.encode(),
        None,
        digest(target),
        target_type,
        None,
        date,
        *[None] * 3,
    )


def make_entry_row(directory: str, name: bytes, entry_type: str, target: str) -> tuple:
    return (digest(directory), name, entry_type, digest(target), 0)


@pytest.fixture(scope="module")
def project(tmp_path_factory) -> str:
    """Write a library with commits c1 to c3, a fork of c2, and an app with c2 as a submodule."""
    heads = {"lib": (2020, "c3"), "fork": (2021, "f1"), "app": (2022, "a1")}
    trees = {"c1": "src", "c2": "src", "c3": "top", "f1": "src", "a1": "app-root"}
    tables = {
        "visit_statuses": [
            (url, 1, year(visit_year), "full", digest(url), "git")
            for url, (visit_year, _) in heads.items()
        ],
        "snapshot_branches": [
            (digest(url), b"HEAD", digest(head), "revision")
            for url, (_, head) in heads.items()
        ],
        "releases": [
            make_release_row("undated", "c3", "revision", None),
            make_release_row("v1", "c1", "revision", year(2018)),
            make_release_row("v2", "undated", "release", year(2019)),
            make_release_row("broken", "nothing", "release", year(2017)),
        ],
        "revisions": [
            make_revision_row(digest(c), directory=digest(tree))
            for c, tree in trees.items()
        ],
        "revision_history": [
            (digest(child), digest(parent), 0)
            for child, parent in (
                ("c2", "c1"),
                ("c3", "c2"),
                ("f1", "c2"),
                ("f1", "c2"),
            )
        ],
        "directory_entries": [
            make_entry_row("src", b"main.c", "file", "code"),
            make_entry_row("top", b"old", "dir", "src"),
            make_entry_row("top", b"new", "dir", "src"),
            make_entry_row("app-root", b"vendor", "rev", "c2"),
        ],
        "file_contents": [("", digest("code"), "", "", 10, "visible")],
        "journal_messages": [
            b.make_message("revision", 1, b.make_revision("c4", "c3", "lost"))
        ],
        "list_lines": [
            ("subset", node("rev", "c3")),
            *(("masked", line) for line in ("# note", node("dir", "top").upper())),
            ("masked", f"old:9:rev:{digest('c4')}"),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("project"), tables)


def test_shared_subtree_is_listed_and_counted_once_per_path(spark, project):
    listing = rows(graph.head_tree_listing(spark, project).select("origin", "path"))
    assert [(origin, bytes.fromhex(path)) for origin, path in listing] == [
        ("fork", b"main.c"),
        ("lib", b"new/main.c"),
        ("lib", b"old/main.c"),
    ]
    assert rows(graph.directory_total_sizes(spark, project)) == sorted(
        [
            (digest("src"), 1, 10, 1),
            (digest("top"), 2, 20, 2),
            (digest("app-root"), 0, 0, 1),
        ]
    )


def test_releases_resolve_transitively_and_include_ancestor_commits(spark, project):
    assert rows(graph.release_final_targets(spark, project)) == sorted(
        [
            (digest("undated"), "resolved", digest("c3"), "revision", 1, digest("top")),
            (digest("v1"), "resolved", digest("c1"), "revision", 1, digest("src")),
            (digest("v2"), "resolved", digest("c3"), "revision", 2, digest("top")),
            (digest("broken"), "dangling", None, None, None, None),
        ]
    )
    first_release_df = graph.revision_first_release(spark, project).select(
        "id", "released_at"
    )
    expected_dates = {
        "c1": year(2018),
        "c2": year(2019),
        "c3": year(2019),
        "f1": None,
        "a1": None,
    }
    assert dict(rows(first_release_df)) == {
        digest(commit): date for commit, date in expected_dates.items()
    }


def test_fork_divergence_and_submodule_providers(spark, project):
    assert rows(graph.fork_divergence(spark, project)) == [("fork", "lib", 1, 1, 2)]
    assert rows(graph.submodule_dependencies(spark, project)) == [
        ("app", b"vendor".hex(), digest("c2"), 2, "lib")
    ]


def test_degrees_count_distinct_neighbours(spark, project):
    degrees_df = (
        graph.graph_degree_distribution(spark, project)
        .where("kind = 'dir'")
        .drop("kind")
    )
    assert rows(degrees_df) == [("in", 1, 2), ("in", 4, 1), ("out", 1, 3)]


def test_yearly_growth_counts_only_newly_reachable_nodes(spark, project):
    growth_df = graph.graph_growth_by_year(spark, project).where(
        "kind IN ('rev', 'dir')"
    )
    assert rows(growth_df) == [
        (2020, "dir", 2, 2),
        (2020, "rev", 3, 3),
        (2021, "rev", 1, 4),
        (2022, "dir", 1, 3),
        (2022, "rev", 1, 5),
    ]


def test_finds_external_and_dangling_references(spark, project):
    external_refs_df = graph.subdataset_open_links(spark, project).select("node_id")
    assert rows(external_refs_df) == [(node("dir", "top"),), (node("rev", "c2"),)]
    dangling_refs_df = journal.journal_reference_holes(spark, project).select("node_id")
    assert rows(dangling_refs_df) == [(node("dir", "root"),), (node("rev", "lost"),)]


def test_malformed_mask_lines_leave_nodes_unmasked(spark, project, caplog):
    assert rows(journal.mask_list_audit(spark, project).drop("line")) == [
        (None, "unusable", 0, 0, False),
        (node("dir", "top"), "miswritten", 2, 0, True),
        (node("rev", "c4"), "foreign_prefix", 0, 1, True),
    ]
    assert "3 mask lines" in caplog.text


def test_adjacency_offsets_locate_node_neighbours(spark, project, tmp_path):
    graph.graph_adjacency_lists(spark, project, str(tmp_path))
    nodes, forward, backward, offsets = (
        rows(spark.read.orc(str(tmp_path / name)))
        for name in ("nodes", "forward", "backward", "offsets")
    )
    ids = [node_id for _, node_id in nodes]
    assert ids == sorted(ids) and len(offsets) == len(ids)
    _, start, length, back_start, back_length = offsets[ids.index(node("rev", "c2"))]
    assert [ids[n] for _, n in forward[start:][:length]] == [
        node("dir", "src"),
        node("rev", "c1"),
    ]
    assert {ids[n] for _, n in backward[back_start:][:back_length]} == {
        node("dir", "app-root"),
        node("rev", "c3"),
        node("rev", "f1"),
    }


def test_clock_audit_flags_timestamp_anomalies(spark, data_dir):
    dates = {
        "sound": year(2020),
        "before-parent": year(2019),
        "ahead": year(2090),
        "none": None,
    }
    input_dir = data_dir(
        revisions=[
            make_revision_row(name, date=ts, committer_date=ts)
            for name, ts in dates.items()
        ],
        revision_history=[("before-parent", "sound", 0)],
    )
    assert rows(studies.revision_clock_audit(spark, input_dir)) == [
        ("ahead", "future"),
        ("before-parent", "before_parent"),
        ("none", "no_date"),
    ]


def test_popular_origin_selection_uses_first_qualifying_site(spark, data_dir):
    input_dir = data_dir(
        visit_statuses=[(url, 1, year(2020), "full", None, None) for url in "abc"],
        origin_rankings=[
            *(("a", site, "C", 5) for site in ("hub", "distro", "lab")),
            *(("b", "lab", "C", 1), ("b", "hub", "C", 3), ("b", "hub", "C", 4)),
            *(
                ("c", "blog", "C", 9),
                ("c", "hub", None, 9),
                ("unarchived", "hub", "C", 9),
            ),
        ],
    )
    selected_df = studies.popular_origin_selection(spark, input_dir)
    assert rows(selected_df) == [("C", "a", "lab", 5), ("C", "b", "hub", 4)]


def test_overflowing_totals_are_clamped_to_int64_max(spark, data_dir):
    input_dir = data_dir(
        directory_entries=[
            make_entry_row("top", b"%d.iso" % n, "file", str(n)) for n in range(3)
        ],
        file_contents=[("", digest(n), "", "", 2**62, "visible") for n in range(3)],
    )
    for job in (graph.directory_total_sizes, studies.file_extension_sizes):
        assert rows(job(spark, input_dir).select("total_bytes")) == [(2**63 - 1,)]
