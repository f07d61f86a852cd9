"""Test jobs on published datasets: compaction, import, diff, graph lists, subdatasets and merge."""

import io
import re
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.orc
import pytest
import zstandard
from graphlake.graph import queries as graph_queries
from graphlake.model import DATASET_TABLES
from graphlake.plans.compaction import compact_dataset
from graphlake.plans.comparison import compare_releases
from graphlake.plans.graph_lists import sort_graph
from graphlake.plans.imports import import_blobs, import_graph
from graphlake.plans.subdataset import build_teaser
from graphlake.plans.upkeep import merge_journal
from graphlake.sinks.orc import write_table
from graphlake.sources.journal import MESSAGE_SCHEMA
from graphlake.sources.tables import Archive, read_orc
from graphlake.storage.output import OutputFolder
from graphlake.storage.scratch import unique_name
from tests import builders as b
from tests.builders import make_arrow_table, digest, node
from tests.comparing import assert_tables_equal, get_file_mtimes, rows, read_text_lines

HISTORY = DATASET_TABLES["revision_history"]
RELEASES = DATASET_TABLES["releases"]
PRE_EPOCH_DATE = datetime(1901, 2, 3, 4, 5, 6, 789, UTC)

TABLE_STATS_SQL = """
-- uses: owned_rows
SELECT coalesce(table_name, 'all') AS table_name, count(*) FILTER (is_owner) AS row_count,
    count(DISTINCT node_id) AS node_count, count(node_id) FILTER (NOT is_owner) AS edge_count
FROM (
    SELECT table_name, unnest([src, dst]) AS node_id, unnest([true, false]) AS is_owner
    FROM owned_rows
)
GROUP BY ROLLUP (table_name)
"""


@pytest.mark.parametrize("file_count", [1, 24])
def test_compaction_writes_target_size_files_across_tasks(
    spark, folder, tmp_path, file_count
):
    history_df = spark.range(30_000, numPartitions=file_count).selectExpr(
        "sha1(string(id DIV 2)) AS id",
        "sha1(string(-id DIV 2)) AS parent_id",
        "0 AS parent_rank",
    )
    write_table(history_df, HISTORY, folder)
    mtimes_before = get_file_mtimes(folder.root)
    output_dir = tmp_path / "compacted"
    target_bytes = 150_000
    report_df = compact_dataset(
        spark, folder.root, str(output_dir), target_bytes, [HISTORY]
    )

    sizes = {path.name[:10]: path.stat().st_size for path in output_dir.rglob("*.orc")}
    expected_stats = (file_count, len(sizes), sum(sizes.values()), max(sizes.values()))
    assert rows(report_df) == [(HISTORY.name, *expected_stats)]
    assert 2 < len(sizes) <= 1 + 2 * sum(sizes.values()) / target_bytes
    assert max(sizes.values()) <= 2 * target_bytes
    assert_tables_equal(read_orc(spark, str(output_dir), HISTORY), history_df)
    assert get_file_mtimes(folder.root) == mtimes_before


def test_compaction_rejects_schema_mismatch(spark, frame, folder, tmp_path):
    write_table(frame([("a", "b", 0)], HISTORY.schema), HISTORY, folder)
    mismatched_table = make_arrow_table(
        [("a", "b", 0)], "id string, parent_id string, parent_rank bigint"
    )
    pyarrow.orc.write_table(
        mismatched_table, folder.path("orc", HISTORY.name, "stray.orc")
    )
    with pytest.raises(ValueError, match="stray.orc has"):
        compact_dataset(
            spark, folder.root, str(tmp_path / "compacted"), tables=[HISTORY]
        )
    assert not (tmp_path / "compacted").exists()


def test_import_blobs_packs_files_regardless_of_path_or_size(spark, tmp_path):
    # The last file is deliberately corrupt: its content does not match the digest in its name.
    blobs = {
        digest(""): b"",
        f"_a/b c/{digest('x')}": b"x",
        f".d/{digest('y')}": b"\xff\r\n\0",
    }
    for name, data in blobs.items():
        (tmp_path / "loose" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "loose" / name).write_bytes(data)
    packed_df = import_blobs(spark, str(tmp_path / "loose"), str(tmp_path / "packed"))
    assert rows(packed_df) == sorted(
        (name[-40:], data, len(data) < 2) for name, data in blobs.items()
    )


def test_import_graph_reads_multi_frame_zstd_files(spark, tmp_path):
    edge_lines = [f"{node('dir', 1)} {node('cnt', 2)}  33188"] * 2
    (tmp_path / "in" / "directory").mkdir(parents=True)
    for kind, lines in (("edges", edge_lines), ("nodes", [node("dir", 1)] * 2)):
        frames = b"".join(zstandard.compress(f"{line}\n".encode()) for line in lines)
        (tmp_path / "in" / "directory" / f"0.{kind}.csv.zst").write_bytes(frames)
    tables = import_graph(spark, str(tmp_path / "in"), str(tmp_path / "tables"))
    assert {
        name: table_rows
        for name, table in tables.items()
        if (table_rows := rows(table))
    } == {
        "directory_entry": [("dir", digest(1), "cnt", digest(2), b"", 33188)] * 2,
        "node": [("dir", digest(1))],
    }


def test_compare_releases_matches_rows_by_key(archive):
    unchanged_row = ("a", "p", 0)
    old_only_row = ("a", "q", 1)
    old_release = archive(
        revision_history=[unchanged_row, unchanged_row, old_only_row, ("gone", "p", 0)],
        revisions=[
            b.make_revision_row("a", date=PRE_EPOCH_DATE),
            b.make_revision_row("b"),
        ],
    )
    new_release = archive(
        revision_history=[unchanged_row, ("a", "other", 0), ("a", "r", 2)],
        revisions=[b.make_revision_row("a", message=b""), b.make_revision_row("b")],
    )
    assert rows(compare_releases(old_release, new_release)) == [
        ("revision_history", "arc:1:rev:a", 1, 1, 2, "parent_id"),
        ("revision_history", "arc:1:rev:gone", 0, 1, 0, ""),
        ("revisions", "arc:1:rev:a", 0, 1, 1, "date,message"),
        ("revisions", "arc:1:rev:b", 1, 0, 0, ""),
    ]


def get_shuffle_keys(df) -> list[str]:
    """Return the hash partitioning keys of each shuffle in the plan, up to the first cached table."""
    plan = (
        df._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    )
    return re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)
    )


def test_compare_releases_shuffles_each_table_once(archive):
    history = [(digest(n), digest(n + 1), 0) for n in range(20)]
    diff_df = compare_releases(archive(revision_history=history), archive())
    assert len(get_shuffle_keys(diff_df)) == len(DATASET_TABLES)


@pytest.mark.parametrize("large_owner", ["a", None])
def test_compare_releases_repartitions_skewed_owners_without_changing_result(
    archive, as_if_large, large_owner
):
    def make_history(*parents: tuple) -> list[tuple]:
        edge_case_rows = [
            (owner, *parent) for owner in ("a", "", None) for parent in parents
        ]
        return (
            edge_case_rows + [(large_owner, "p", rank) for rank in range(10, 110)] * 2
        )

    old_rows = make_history(("p", 0), ("p", 0), ("q", 0), (None, None))
    new_rows = make_history(("p", 0), (None, 0), ("r", 0), (None, None))
    diff_df = compare_releases(
        archive(revision_history=old_rows), archive(revision_history=new_rows)
    )
    assert rows(diff_df.drop("table_name")) == [
        (node_id, 102 if owner == large_owner else 2, 1, 2, "parent_id")
        for owner, node_id in ((None, None), ("", "arc:1:rev:"), ("a", "arc:1:rev:a"))
    ]
    assert "owner, id, parent_rank, parent_id" in get_shuffle_keys(diff_df)


def test_sort_graph_writes_lists_and_stats_from_zstd_files(
    spark, folder, tmp_path, as_if_large
):
    nodes = [node("dir", n) for n in range(20)] + [node("snp", 1), node("snp", 1)]
    edges = [f"{node('dir', 1)} {node('cnt', 7)} Yg== 33188"] * 2 + [
        f"{node('dir', 1)} {node('dir', 1)}  16384",
        f"{node('snp', 1)} {node('rev', 2)} QQ==",
        f"{node('rev', 'unlisted')} {node('dir', 2)}",
    ]
    (tmp_path / "in" / "mixed").mkdir(parents=True)
    for kind, lines in (("nodes", nodes), ("edges", edges)):
        frames = b"".join(zstandard.compress(f"{line}\n".encode()) for line in lines)
        (tmp_path / "in" / "mixed" / f"graph-0.{kind}.csv.zst").write_bytes(frames)

    sort_graph(spark, str(tmp_path / "in"), folder)

    assert sorted(read_text_lines(folder.path("graph.edges"))) == sorted(edges)
    assert read_text_lines(folder.path("graph.nodes")) == sorted(
        {*nodes, node("cnt", 7), node("rev", 2)}
    )
    assert read_text_lines(folder.path("graph.labels")) == ["QQ==", "Yg=="]
    assert {
        path.name: path.read_text() for path in Path(folder.root).glob("*.txt")
    } == {
        "graph.edges.count.txt": "5\n",
        "graph.nodes.count.txt": "23\n",
        "graph.labels.count.txt": "2\n",
        "graph.edges.stats.txt": "dir:cnt 2\ndir:dir 1\nrev:dir 1\nsnp:rev 1\n",
        "graph.nodes.stats.txt": "cnt 1\ndir 20\nrev 1\nsnp 1\n",
    }


def test_teaser_and_reachability_jobs_write_expected_lists(
    spark, data_dir, frame, tmp_path
):
    data_path = data_dir(
        visit_statuses=[
            (url, 1, PRE_EPOCH_DATE, "full", digest(url), None)
            for url in ("top", "other")
        ],
        snapshot_branches=[(digest("top"), b"main", digest("tip"), "revision")],
        revision_history=[(digest("tip"), digest("first"), 0)],
        list_lines=[("origins", "top")],
    )
    ranking_rows = [
        ("top", "hub", None, 5),
        ("unarchived", "hub", None, 9),
        ("other", "hub", None, 1),
    ]
    rankings_df = frame(ranking_rows, b.ALL_TABLES["origin_rankings"].schema)
    teaser_dir = tmp_path / "teaser"
    build_teaser(
        Archive.from_parquet(spark, data_path),
        rankings_df,
        unique_name("test"),
        str(teaser_dir),
        {"hub": 2},
    )
    graph_queries.reachable_from_origins(spark, data_path, str(tmp_path / "reached"))

    expected = sorted(
        [
            node("ori", "top"),
            node("snp", "top"),
            node("rev", "tip"),
            node("rev", "first"),
        ]
    )
    assert read_text_lines(teaser_dir / "lists" / "origins") == ["top"]
    assert (
        read_text_lines(teaser_dir / "lists" / "node_ids")
        == read_text_lines(tmp_path / "reached")
        == expected
    )


def test_merge_journal_prefers_existing_rows_and_is_idempotent(
    spark, archive, frame, folder, tmp_path
):
    messages = [
        b.make_message("revision", 1, b.make_revision("old", "from journal")),
        b.make_message(
            "revision", 1, b.make_revision("new", "second partition"), partition=1
        ),
        b.make_message("revision", 9, b.make_revision("new", "first partition")),
        b.make_message("revision", 10, "cut o"),
    ]
    messages = frame(messages, MESSAGE_SCHEMA)
    published = archive(revision_history=[(digest("old"), digest("published"), 0)] * 2)

    report = rows(merge_journal(published, messages, None, folder))
    merged = Archive.from_orc(spark, folder.root)
    assert set(rows(merged.revision_history.select("parent_id"))) == {
        (digest("published"),),
        (digest("first partition"),),
    }
    assert rows(spark.read.orc(folder.path("quarantine")).select("log_offset")) == [
        (10,)
    ]

    Path(folder.path("_state", "stamps", "revisions.json")).unlink()
    assert rows(merge_journal(published, messages, None, folder)) == report
    rerun_folder = OutputFolder.fresh(spark, "again", str(tmp_path / "again"))
    assert (
        rows(merge_journal(merged, messages, None, rerun_folder).select("rows_added"))
        == [(0,)] * 7
    )
