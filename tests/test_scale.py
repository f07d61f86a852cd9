"""Test that the optimizations for large, deep and skewed data do not change job results."""

import re
from datetime import UTC, datetime

import pytest

from graphlake.cli import get_query_registry
from graphlake.graph import lookups, queries
from graphlake.graph.edge_index import EdgeIndex
from graphlake.graph.links import build_edges
from graphlake.graph.origin_history import OriginHistories
from graphlake.operators import blocks, traversal
from graphlake.sinks.orc import write_archive
from graphlake.sources.tables import Archive, read_table
from graphlake.sql import get_statement
from graphlake.studies.integrity import verify_directory_ids
from tests.builders import digest, node, make_revision_row
from tests.comparing import assert_tables_equal, rows, run_sql

VISIT_DATE = datetime(2024, 1, 1, tzinfo=UTC)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "branch_alias_resolution",
        "branch_changes_between_visits",
        "export_directories",
        "export_revisions",
        "graph_dangling_nodes",
        "graph_node_list",
        "head_tree_listing",
        "lookup_predecessors",
        "origin_snapshot_periods",
        "reachable_from_origins",
        "reidentify_revision_persons",
        "revisions_with_parents",
    ],
)
def test_queries_match_sql_with_salted_joins_and_many_partitions(
    spark, awkward_dir, as_if_large, name
):
    result_df = get_query_registry()[name](spark, awkward_dir)
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition", get_executed_plan(result_df)
    )
    assert_tables_equal(result_df, run_sql(awkward_dir, get_statement(name)))


def test_large_directories_are_hashed_in_chunks(spark, awkward_dir):
    audit_df = verify_directory_ids(
        read_table(spark, awkward_dir, "directory_entries"), entries_per_piece=3
    )
    assert_tables_equal(
        audit_df, run_sql(awkward_dir, get_statement("directory_id_audit"))
    )


def make_forked_history(length: int, forks: int) -> dict[str, list[tuple]]:
    """Build a main branch with a short merge every fifth commit and forks of its latest commits."""
    parents = {("main", n): [("main", n - 1)] for n in range(1, length)}
    for n in range(5, length, 5):
        parents["main", n].append(("side", n))
        parents["side", n] = [("main", n - 1 - n % 4)]
    parents |= {("fork", n): [("main", length - 1 - n)] for n in range(forks)}
    return {
        "revision_history": [
            (digest(child), digest(parent), rank)
            for child in parents
            for rank, parent in enumerate(parents[child])
        ],
        "revisions": [
            make_revision_row(digest(commit), author=b"%d" % (commit[1] % 50))
            for commit in parents
        ],
        "snapshot_branches": [
            (digest(n), b"HEAD", digest(("fork", n)), "revision") for n in range(forks)
        ]
        + [(digest(0), b"refs/pull/1", digest(("side", 5)), "revision")],
        "visit_statuses": [
            (f"url{n}", 1, VISIT_DATE, "full", digest(n), None) for n in range(forks)
        ],
        "list_lines": [("origins", "url1")],
    }


def test_deep_history_is_traversed_in_few_iterations(spark, data_dir, monkeypatch):
    data_path = data_dir(**make_forked_history(length=1500, forks=2))
    store_calls = []
    original_store = traversal.store
    monkeypatch.setattr(traversal, "PASSES_BEFORE_LEAPING", 1)
    monkeypatch.setattr(
        traversal,
        "store",
        lambda *args, **kwargs: store_calls.append(args)
        or original_store(*args, **kwargs),
    )
    reachable_df = queries.reachable_from_origins(spark, data_path)
    assert_tables_equal(
        reachable_df, run_sql(data_path, get_statement("reachable_from_origins"))
    )
    assert len(store_calls) <= 5


def test_shared_history_is_not_duplicated_per_fork(spark, data_dir):
    data_path = data_dir(**make_forked_history(length=300, forks=30))
    histories = OriginHistories(Archive.from_parquet(spark, data_path))
    assert_tables_equal(
        histories.sizes(), run_sql(data_path, get_statement("origin_history_sizes"))
    )
    assert histories._entries.count() <= 2 * 30
    # Each of the 30 forks has all 50 authors.
    assert 50 <= histories.lineage_ties().count() <= 2 * (30 + 50)


def test_tree_reachable_from_multiple_years_is_traversed_once(
    spark, data_dir, monkeypatch
):
    # HEAD advances one commit per year, but the tree has the second-to-last commit as a submodule.
    years = range(2016, 2024)
    entries = [
        (digest("root"), b"%d" % n, "dir", digest(("sub", n)), 0o40000)
        for n in range(200)
    ]
    data_path = data_dir(
        visit_statuses=[
            ("u", y, VISIT_DATE.replace(year=y), "full", digest(y), None) for y in years
        ],
        snapshot_branches=[(digest(y), b"HEAD", digest(y), "revision") for y in years],
        revisions=[
            make_revision_row(digest(y), directory=digest("root")) for y in years[2:]
        ],
        revision_history=[(digest(y), digest(y - 1), 0) for y in years],
        directory_entries=[
            *entries,
            (digest("root"), b"lib", "rev", digest(2022), 0o160000),
        ],
    )
    scratch_tables = []
    original_store = traversal.store

    def recording_store(*args, **kwargs):
        scratch_tables.append(original_store(*args, **kwargs))
        return scratch_tables[-1]

    monkeypatch.setattr(traversal, "store", recording_store)
    growth_df = queries.graph_growth_by_year(spark, data_path)
    assert_tables_equal(
        growth_df, run_sql(data_path, get_statement("graph_growth_by_year"))
    )
    assert sum(table.rows for table in scratch_tables) < 2 * len(entries)


def test_generations_of_criss_cross_merges_are_computed_in_one_traversal(
    spark, data_dir, monkeypatch
):
    commits = [(branch, n) for branch in (0, 1) for n in range(2000)]
    history = [
        (digest((branch, n)), digest((branch ^ rank, n - 1)), rank)
        for branch, n in commits
        for rank in (0, 1)
    ]
    data_path = data_dir(
        revisions=[make_revision_row(digest(c)) for c in commits],
        revision_history=history,
    )
    walk_calls = []
    original_walk = blocks.BlockedGraph._walk
    monkeypatch.setattr(
        blocks.BlockedGraph,
        "_walk",
        lambda *args: walk_calls.append(args) or original_walk(*args),
    )
    expected = sorted(
        (digest((branch, n)), n + 1, digest((branch, 0))) for branch, n in commits
    )
    assert rows(queries.revision_generations(spark, data_path)) == expected
    assert len(walk_calls) == 1


def test_edge_index_pushes_down_frontier_range_filters(frame, as_if_large):
    edges = [
        (node(kind, n), node(kind, n + 1))
        for kind in ("rev", "dir")
        for n in range(200)
    ]
    index = EdgeIndex(frame(edges, "src string, dst string"))
    pruned_edges_df = index.near(frame([(node("rev", 7),)], "src string"))
    assert rows(pruned_edges_df) == [(node("rev", 7), node("rev", 8))]
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(src", get_executed_plan(pruned_edges_df)
    )


def test_short_id_list_is_pushed_down_to_orc_scans(spark, awkward_dir, folder, frame):
    archive = write_archive(Archive.from_parquet(spark, awkward_dir), folder)
    node_ids_df = frame([(node("dir", 1),), (node("dir", "absent"),)], "line string")
    presence_df = lookups.check_node_presence(archive, node_ids_df)
    assert "PushedFilters: [In(directory_id" in get_executed_plan(presence_df)
    assert sorted(status for _, status in rows(presence_df)) == ["absent", "present"]


def test_unused_tables_and_columns_are_pruned(spark, awkward_dir):
    edges_df = build_edges(Archive.from_parquet(spark, awkward_dir), with_aliases=False)
    plan = get_executed_plan(edges_df.where("src_kind = 'rev'").select("src", "dst"))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "id:string,directory:string",
        "id:string,parent_id:string",
    ]


def test_filters_on_message_fields_do_not_reparse_json(spark, awkward_dir):
    plan = get_executed_plan(
        get_query_registry()["journal_key_conflicts"](spark, awkward_dir)
    )
    filters = [line for line in plan.splitlines() if "Filter " in line]
    assert filters and not any("from_json" in line for line in filters)
    assert "PushedFilters: [In(topic" in plan
