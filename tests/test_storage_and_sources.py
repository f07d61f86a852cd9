"""Tests for scratch tables, output folders, Kafka source requests and the CLI."""

import io
import json
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from typing import NamedTuple

import pytest

from graphlake.cli import main
from graphlake.journal.bounds import Bounds, plan_bounds
from graphlake.session import run_concurrently
from graphlake.sources.journal import KafkaJournal
from graphlake.storage import files
from graphlake.storage.output import FolderInUseError, OutputFolder
from graphlake.storage.scratch import get_scratch_root, store, store_result, unique_name
from tests import builders as b
from tests.comparing import rows, read_text_lines

LOGGED_AT = datetime(2025, 1, 1, tzinfo=UTC)
KAFKA_RECORD_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"


def test_scratch_table_exists_under_scratch_root_until_dropped(spark):
    scratch_table = store(spark.range(3, numPartitions=1))
    (path,) = scratch_table.frame.inputFiles()
    assert scratch_table.rows == 3 and files.is_within(
        spark, path, get_scratch_root(spark)
    )
    scratch_table.drop()
    assert not files.exists(spark, path)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_scratch_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_output_folder_skips_completed_steps_and_rejects_other_runs(spark, folder):
    assert folder.once("step", lambda: {"rows": 1}) == {"rows": 1}
    reopened = OutputFolder.claim(spark, folder.root, "test")
    assert reopened.once("step", lambda: {"rows": 2}) == {"rows": 1}
    with pytest.raises(FolderInUseError):
        OutputFolder.claim(spark, folder.root, "another")


def test_read_json_returns_none_for_truncated_file(spark, tmp_path):
    (tmp_path / "stamp.json").write_text('{"rows": ')
    assert files.read_json(spark, str(tmp_path / "stamp.json")) is None


def test_run_concurrently_completes_remaining_jobs_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: results.append(6 // n), [0, 1, 2])
    assert sorted(results) == [3, 6]


def test_store_result_cleans_up_intermediate_scratch_tables(spark):
    intermediate_paths = []

    def job():
        dfs = run_concurrently(
            spark, lambda n: store(spark.range(n, n + 1)).frame, [0, 1]
        )
        intermediate_paths.extend(path for df in dfs for path in df.inputFiles())
        return dfs[0].union(dfs[1])

    assert rows(store_result(spark, job).frame) == [(0,), (1,)]
    assert intermediate_paths and not any(
        files.exists(spark, path) for path in intermediate_paths
    )


class FakePartition(NamedTuple):
    topic: str
    number: int

    def partition(self) -> int:
        return self.number


@pytest.fixture
def kafka(spark, frame) -> SimpleNamespace:
    """Mock the Kafka connector and consumer. Each topic has fake offsets 100 to 199."""
    calls = SimpleNamespace(ends=[], loads=[])
    consumer = SimpleNamespace(
        partitionsFor=lambda topic: [FakePartition(topic, 2)],
        beginningOffsets=lambda partitions: dict.fromkeys(partitions, 100),
        endOffsets=lambda partitions: calls.ends.extend(partitions)
        or dict.fromkeys(partitions, 200),
        committed=lambda partitions: {
            partition: (
                SimpleNamespace(offset=lambda: 150)
                if "origin" in partition.topic
                else None
            )
            for partition in partitions
        },
        close=lambda: None,
    )
    jvm_classes = {
        "org.apache.kafka.clients.consumer.KafkaConsumer": lambda config: consumer,
        "org.apache.kafka.common.TopicPartition": FakePartition,
    }

    def load(**options):
        calls.loads.append(options)
        return frame(
            [("made.up.origin", 2, 107, LOGGED_AT, b"key", b"{}")], KAFKA_RECORD_SCHEMA
        )

    session = SimpleNamespace(
        read=SimpleNamespace(load=load),
        range=spark.range,
        _jvm=SimpleNamespace(**jvm_classes),
    )
    calls.journal = KafkaJournal(session, "broker:1", "made.up")
    return calls


def test_kafka_offset_bounds_are_planned_without_reading_messages(kafka):
    object_types = ["content", "origin"]
    offset_ranges = kafka.journal.extents(object_types)
    committed_offsets = kafka.journal.committed("weekly", object_types)
    bounds = plan_bounds(
        offset_ranges, committed_offsets, margin=0.9, object_types=object_types
    )
    assert bounds.ranges == {"content": {2: (100, 200)}, "origin": {2: (135, 200)}}
    assert [partition.topic for partition in kafka.ends] == [
        "made.up.origin",
        "made.up.content",
    ]
    assert not kafka.loads


def test_kafka_read_sets_exact_offsets_and_fail_on_data_loss(kafka):
    messages_df = kafka.journal.read(Bounds({"origin": {2: (107, 108)}, "content": {}}))
    assert rows(messages_df) == [("origin", 2, 107, LOGGED_AT, "key", "{}")]
    (read_options,) = kafka.loads
    parsed_options = [
        json.loads(read_options[key])
        for key in ("assign", "startingOffsets", "endingOffsets")
    ]
    assert parsed_options == [
        {"made.up.origin": value} for value in ([2], {"2": 107}, {"2": 108})
    ]
    assert read_options["failOnDataLoss"] == "true"


def test_cli_end_to_end_from_export_to_subdataset(
    spark, data_dir, tmp_path, capsys, monkeypatch
):
    data_path = data_dir(
        journal_messages=[
            b.make_message("origin", n, {"url": f"url{n}"}) for n in range(3)
        ]
    )
    journal_path = f"{data_path}/journal_messages.parquet"
    base_db, subset_db, direct_db = (unique_name("test") for _ in range(3))
    (tmp_path / "masked.txt").write_text(b.node("ori", "url0") + "\n")
    (tmp_path / "wanted.txt").write_text(b.node("ori", "url2") + "\n")
    (tmp_path / "count.sql").write_text(
        "SELECT count(*) AS n, to_text(X'41FF') AS t FROM origin"
    )
    monkeypatch.setattr("sys.stdin", io.StringIO("SELECT 1 AS a, 2 AS b"))

    for command in (
        f"export {journal_path} @/export --export-id e --types origin --masked @/masked.txt",
        "publish @/export @/public",
        "sort-graph @/public/edges @/sorted --codec zstd",
        "query @/count.sql @/result --dataset @/public",
        "query - @/piped",
        "compact @/public @/compacted",
        "show @/compacted/orc/origin",
        f"subdataset @/wanted.txt {direct_db} @/direct --dataset @/public",
        f"register @/public {base_db} --database-folder @/database",
        f"subdataset @/wanted.txt {subset_db} @/subset --base-database {base_db}",
        f"run journal_key_conflicts {data_path} --save @/conflicts",
    ):
        main(command.replace("@", str(tmp_path)).split())

    assert (tmp_path / "sorted" / "graph.nodes.count.txt").read_text() == "2\n"
    assert read_text_lines(tmp_path / "result") == ["n,t", "2,A?"]
    assert "url1" in capsys.readouterr().out
    assert read_text_lines(tmp_path / "piped") == ["a,b", "1,2"]
    for database in (subset_db, direct_db):
        assert rows(spark.table(f"{database}.origin").select("url")) == [("url2",)]
    assert Path(tmp_path, "conflicts", "_SUCCESS").exists()


def test_cli_exits_with_error_message_for_unknown_object_type(spark, tmp_path):
    with pytest.raises(SystemExit, match="Unknown object types: planet"):
        main(
            [
                "export",
                "journal",
                str(tmp_path),
                "--export-id",
                "e",
                "--types",
                "planet",
            ]
        )
