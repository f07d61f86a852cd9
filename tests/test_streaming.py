"""Test that streaming results are independent of batching, ordering, restarts and replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from graphlake.model import EXPORT_TABLES, PERSON_TABLE
from graphlake.plans.export_queries import export_journal
from graphlake.plans.manifest import read_manifest
from graphlake.sources.journal import MESSAGE_SCHEMA
from graphlake.sources.tables import read_orc
from graphlake.sql import get_statement
from graphlake.storage.scratch import materialize
from graphlake.streaming import export, queries, state
from graphlake.streaming.state import KeyedTable
from tests import builders as b
from tests.comparing import (
    assert_tables_equal,
    get_file_mtimes,
    rows,
    run_sql,
    read_text_lines,
)

STREAMING_QUERIES = [
    queries.stream_latest_visit_status,
    queries.stream_person_table,
    queries.stream_edge_type_counts,
    queries.stream_daily_visit_outcomes,
    queries.stream_visit_completion,
]
NUM_INPUT_BATCHES = 3


@pytest.fixture
def drain_in_parts(spark, awkward_dir, tmp_path):
    """Return a function that writes the shuffled journal in batches, running a query after each.

    It then deletes the last checkpoint commit to simulate a crash, so the next run replays the
    last batch.
    """
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    journal_dir = input_dir / "journal_messages.parquet"
    journal_dir.mkdir(parents=True)
    for name in ("list_lines.parquet", "visit_statuses.parquet"):
        (input_dir / name).symlink_to(Path(awkward_dir, name))
    messages = pq.read_table(Path(awkward_dir, journal_dir.name))

    def run_in_batches(query):
        for batch_id in range(NUM_INPUT_BATCHES):
            batch = messages.take(
                list(range(batch_id, len(messages), NUM_INPUT_BATCHES))
            )
            pq.write_table(batch, journal_dir / f"{batch_id}.parquet")
            query(spark, str(input_dir), str(output_dir))
        delete_file_and_checksum(
            output_dir, "**/checkpoint/commits", str(NUM_INPUT_BATCHES - 1)
        )
        return output_dir, lambda: query(spark, str(input_dir), str(output_dir))

    return run_in_batches


def delete_file_and_checksum(root: Path, dir_pattern: str, filename: str) -> None:
    (directory,) = root.glob(dir_pattern)
    (directory / filename).unlink()
    (directory / f".{filename}.crc").unlink()


@pytest.mark.parametrize("query", STREAMING_QUERIES, ids=lambda query: query.__name__)
def test_view_matches_sql_after_restarts_and_replay(query, drain_in_parts, awkward_dir):
    output_dir, replay = drain_in_parts(query)
    table_dirs = [path for path in output_dir.iterdir() if path.name != "_state"]
    mtimes_before = [get_file_mtimes(table_dir) for table_dir in table_dirs]
    assert_tables_equal(replay(), run_sql(awkward_dir, get_statement(query.__name__)))
    assert [get_file_mtimes(table_dir) for table_dir in table_dirs] == mtimes_before


def test_streaming_export_matches_batch_export(
    spark, drain_in_parts, awkward_dir, tmp_path
):
    stream_dir, replay = drain_in_parts(queries.stream_export_drain)
    # Simulate a crash just before the batch was marked as complete.
    delete_file_and_checksum(
        stream_dir, "dataset/_state/extents/versions", f"{NUM_INPUT_BATCHES - 1}.json"
    )
    assert_tables_equal(
        replay(), run_sql(awkward_dir, get_statement("stream_export_drain"))
    )

    batch_dir = tmp_path / "batch"
    export_journal(spark, awkward_dir, str(batch_dir), formats=["orc", "edges"])
    subdir_by_table = dict.fromkeys(EXPORT_TABLES.values(), "dataset") | {
        PERSON_TABLE: "sensitive"
    }
    for table, subdir in subdir_by_table.items():
        assert_tables_equal(
            *(
                read_orc(spark, str(root / subdir), table)
                for root in (stream_dir, batch_dir)
            )
        )
    quarantine_paths = (
        str(root / "sensitive" / "quarantine") for root in (stream_dir, batch_dir)
    )
    assert_tables_equal(
        *(spark.read.orc(path, recursiveFileLookup=True) for path in quarantine_paths)
    )
    stream_dataset = stream_dir / "dataset"
    batch_dataset = batch_dir / "dataset"
    assert sorted(read_text_lines(stream_dataset / "edges")) == sorted(
        read_text_lines(batch_dataset / "edges")
    )
    manifests = [
        read_manifest(spark, str(root)) for root in (stream_dataset, batch_dataset)
    ]
    assert manifests[0]["offsets"] == manifests[1]["offsets"]


def test_small_batch_does_not_compact_large_table(spark, frame, folder):
    table = KeyedTable(folder, "totals", ["key"], {"n": F.sum})
    table.merge(spark.range(5000).selectExpr("sha1(string(id)) AS key", "1L AS n"), 0)
    for batch_id in (1, 2, 2):
        table.merge(frame([("new", 2), ("new", 3)], "key string, n bigint"), batch_id)
    assert rows(table.read().where("n > 1")) == [("new", 10)]
    assert not list(Path(folder.path("totals")).glob("folded_*"))

    table.merge(spark.range(5000).selectExpr("sha1(string(id)) AS key", "1L AS n"), 3)
    assert all("folded_3" in path for path in table.read().inputFiles())
    assert rows(table.read().groupBy("n").count()) == [(2, 5000), (10, 1)]


def test_merge_raises_when_previous_state_is_missing(frame, folder):
    with pytest.raises(FileNotFoundError, match="after batch 4"):
        KeyedTable(folder, "keys", ["key"]).merge(frame([("a",)], "key string"), 5)


def test_lookup_prunes_buckets_and_compaction_skips_base_part(
    spark, frame, folder, monkeypatch
):
    monkeypatch.setattr(state, "MAX_PARTS", 2)
    table = KeyedTable(folder, "totals", ["key"], {"n": F.sum}, buckets=8)
    table.merge(spark.range(500).selectExpr("string(id) AS key", "1L AS n"), 0)
    for batch_id in (1, 2):
        table.merge(frame([("7", 1)], "key string, n bigint"), batch_id)
    keys_df = materialize(frame([("7",)], "key string"))
    result_df = table.lookup(keys_df, 3)
    assert rows(result_df) == [("7", 3)]
    scanned_dirs = {
        Path(path).parts[-3:-1]
        for path in set(result_df.inputFiles()) - set(keys_df.inputFiles())
    }
    parts, buckets = map(set, zip(*scanned_dirs, strict=True))
    assert parts == {"changes_0", "folded_2"} and len(buckets) == 1


@pytest.fixture
def deliver(tmp_path):
    """Return a function that adds a message file, sets the mask list and returns the input path."""
    input_dir = tmp_path / "data"
    journal_dir = input_dir / "journal_messages.parquet"
    journal_dir.mkdir(parents=True)

    def write_batch(messages: list[tuple], masked: tuple[str, ...] = ()) -> str:
        tables = {
            "list_lines": [("masked", line) for line in masked],
            "visit_statuses": [],
        }
        for name, records in tables.items():
            pq.write_table(
                b.make_arrow_table(records, b.ALL_TABLES[name].schema),
                input_dir / f"{name}.parquet",
            )
        file_index = len(list(journal_dir.iterdir()))
        pq.write_table(
            b.make_arrow_table(messages, MESSAGE_SCHEMA),
            journal_dir / f"{file_index}.parquet",
        )
        return str(input_dir)

    return write_batch


def test_late_message_with_lower_offset_rewrites_only_one_part(
    spark, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr(export, "OBJECTS_PER_PART", 10)
    output_dir = str(tmp_path / "output")
    table_dir = tmp_path / "output" / "dataset" / "orc" / "origin"
    initial_messages = [
        b.make_message("origin", n, {"url": f"url{n}"}) for n in range(10, 50)
    ]
    queries.stream_export_drain(spark, deliver(initial_messages), output_dir)
    mtimes_before = get_file_mtimes(table_dir)
    late_message = b.make_message("origin", 1, {"url": "earlier"}, key="key-20")
    queries.stream_export_drain(spark, deliver([late_message]), output_dir)

    assert len({path.parent for path in mtimes_before}) == 4
    assert (
        len(
            {
                path.parent
                for path, _ in mtimes_before.items()
                - get_file_mtimes(table_dir).items()
            }
        )
        == 1
    )
    urls_df = read_orc(spark, f"{output_dir}/dataset", EXPORT_TABLES["origin"]).select(
        "url"
    )
    assert rows(urls_df) == [
        ("earlier",),
        *((f"url{n}",) for n in range(10, 50) if n != 20),
    ]


def test_mask_list_change_between_runs_removes_rows_or_raises(spark, deliver, tmp_path):
    messages = [
        *(
            b.make_message("origin_visit_status", n, b.make_visit_status(f"url{n}"))
            for n in (1, 2)
        ),
        *(
            b.make_message("release", n, b.make_release(n, author=b.person(b"P%d" % n)))
            for n in (1, 2)
        ),
    ]
    jobs = (queries.stream_export_drain, *STREAMING_QUERIES[:2])
    export_dir, status_dir, person_dir = output_dirs = [
        str(tmp_path / job.__name__) for job in jobs
    ]
    input_dir = deliver(messages)
    for job, output_dir in zip(jobs, output_dirs, strict=True):
        job(spark, input_dir, output_dir)

    deliver([], masked=(b.node("ori", "url1"), b.node("rel", 1)))
    assert queries.stream_export_drain(spark, input_dir, export_dir).count() == 2
    statuses_df = read_orc(
        spark, f"{export_dir}/dataset", EXPORT_TABLES["origin_visit_status"]
    )
    for df in (
        statuses_df,
        queries.stream_latest_visit_status(spark, input_dir, status_dir),
    ):
        assert rows(df.select("origin")) == [("url2",)]
    assert rows(
        read_orc(spark, f"{export_dir}/sensitive", PERSON_TABLE).select("fullname")
    ) == [(b"P2",)]
    with pytest.raises(ValueError, match="mask list has changed"):
        queries.stream_person_table(spark, input_dir, person_dir)
