"""Test export output, validation and resumption. All people and URLs are synthetic."""

import json
import logging
from collections import Counter, defaultdict
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.orc
import pytest
from pyspark.sql.functions import expr

from graphlake import __version__
from graphlake.graph.links import build_edges
from graphlake.journal.bounds import plan_bounds
from graphlake.model import (
    EXPORT_TABLES,
    NODE_PREFIX_SETTING,
    OBJECT_TYPES,
    PERSON_TABLE,
)
from graphlake.plans import export, export_queries
from graphlake.plans.export import ExportSettings, read_committed_offsets, run_export
from graphlake.plans.file_groups import check_file_groups
from graphlake.plans.manifest import manifest_covers, read_manifest
from graphlake.plans.release import publish, run_release
from graphlake.sinks.formats import GraphFormat, OrcFormat, PythonLinesFormat
from graphlake.sinks.graph_files import ZSTD, format_edge_lines
from graphlake.sources.graph_files import read_graph_lines
from graphlake.sources.journal import MESSAGE_SCHEMA, FileJournal, TableJournal
from graphlake.sources.lists import read_named_list
from graphlake.sources.tables import Archive, read_orc
from graphlake.sql import get_statement
from graphlake.storage.output import FolderInUseError
from graphlake.storage.scratch import unique_name
from tests import builders as b
from tests.builders import b64, digest
from tests.comparing import get_file_mtimes, rows, run_sql, read_text_lines


@pytest.fixture(scope="module")
def exported(spark, data_root, tmp_path_factory) -> ExportSettings:
    """Export the smallest test journal and return the export settings."""
    output = str(tmp_path_factory.mktemp("export"))
    formats = ["orc", "edges"]
    return export_queries.export_journal(
        spark, str(data_root / "sf0.001"), output, formats=formats
    )


@pytest.fixture
def journal(frame):
    return lambda messages: TableJournal(frame(messages, MESSAGE_SCHEMA))


@pytest.fixture
def settings(tmp_path):
    def build(*object_types, export_id="test", **options):
        options = {"formats": ["orc"], "object_types": object_types, **options}
        return ExportSettings.under(str(tmp_path / "export"), export_id, **options)

    return build


def origins(*offsets: int) -> list[tuple]:
    return [
        b.make_message("origin", offset, {"url": f"url{offset}"}) for offset in offsets
    ]


def revisions(*offsets: int) -> list[tuple]:
    return [
        b.make_message("revision", offset, b.make_revision(offset, "a", "b"))
        for offset in offsets
    ]


def read_exported_column(
    spark, settings: ExportSettings, table_name: str, column: str
) -> list:
    df = read_orc(spark, settings.output, EXPORT_TABLES[table_name])
    return [value for (value,) in rows(df.select(column))]


def get_bloom_filter_columns(spark, path: Path) -> set[str]:
    """Return the columns that have a bloom filter in an ORC file's first stripe."""
    orc_file = spark._jvm.org.apache.orc.OrcFile
    options = orc_file.readerOptions(spark._jsc.hadoopConfiguration())
    reader = orc_file.createReader(
        spark._jvm.org.apache.hadoop.fs.Path(str(path)), options
    )
    streams = reader.rows().readStripeFooter(reader.getStripes()[0]).getStreamsList()
    names = reader.getSchema().getFieldNames()
    return {
        names[s.getColumn() - 1] for s in streams if "BLOOM" in s.getKind().toString()
    }


def test_tables_are_zstd_orc_with_expected_schemas_and_bloom_filters(spark, exported):
    roots = dict.fromkeys(EXPORT_TABLES.values(), exported.output) | {
        PERSON_TABLE: exported.sensitive_output
    }
    for table, root in roots.items():
        path = next(Path(root, "orc", table.name).glob("*.orc"))
        assert pyarrow.orc.ORCFile(path).compression == "ZSTD"
        assert (
            ", ".join(map(" ".join, spark.read.orc(str(path)).dtypes)) == table.schema
        )
        assert get_bloom_filter_columns(spark, path) == set(table.bloom)


def test_relation_tables_match_reference_sql(spark, exported, data_root):
    for table_name, query_name in (
        ("snapshot_branch", "export_snapshots"),
        ("directory_entry", "export_directories"),
    ):
        table = EXPORT_TABLES[table_name]
        columns = ", ".join(table.columns).replace("name", "unhex(name)")
        sql = f"SELECT {columns} FROM ({get_statement(query_name)}) WHERE name IS NOT NULL"
        expected = run_sql(data_root / "sf0.001", sql)
        assert rows(read_orc(spark, exported.output, table)) == rows(expected)


def test_edge_files_match_edges_derived_from_tables(spark, exported):
    edge_dirs = Path(exported.output, "edges").glob("*/edges")
    edge_lines = sorted(
        (line,) for edge_dir in edge_dirs for line in read_text_lines(edge_dir)
    )
    assert edge_lines == rows(
        format_edge_lines(build_edges(Archive.from_export(spark, exported.output)))
    )


def test_pii_is_written_only_to_sensitive_output(exported):
    assert {p.name for p in Path(exported.output).iterdir()} == {
        "_state",
        "edges",
        "meta",
        "orc",
    }
    assert {p.name for p in Path(exported.output, "orc").iterdir()} == set(
        EXPORT_TABLES
    )
    assert {p.name for p in Path(exported.sensitive_output).iterdir()} == {
        "_state",
        "orc",
        "quarantine",
    }


def test_persons_are_sorted_by_base64_digest(journal, settings, as_if_large):
    releases = [b.make_release(n, author=b.person(b"Person %d" % n)) for n in range(80)]
    config = settings("release")
    run_export(
        journal(
            [b.make_message("release", n, value) for n, value in enumerate(releases)]
        ),
        config,
    )
    parts = sorted(Path(config.sensitive_output, "orc", "person").glob("*.orc"))
    digests = [
        d
        for part in parts
        for d in pyarrow.orc.read_table(part)["sha256_fullname"].to_pylist()
    ]
    assert len(parts) > 1 and len(digests) == 80
    assert digests == sorted(digests, key=b64)


def test_manifest_describes_export_and_is_written_last(spark, exported):
    manifest = read_manifest(spark, exported.output)
    assert manifest["object_types"] == list(manifest["offsets"]) == list(OBJECT_TYPES)
    assert (manifest["flavor"], manifest["privileged"]) == ("full", True)
    assert manifest["export_start"] < manifest["export_end"]
    assert manifest["tool"] == {"name": "graphlake", "version": __version__}
    assert manifest_covers(manifest, ["origin"], ["orc"]) and not manifest_covers(
        manifest, ["origin"], ["notes"]
    )
    mtimes = get_file_mtimes(exported.output) | get_file_mtimes(
        exported.sensitive_output
    )
    assert max(mtimes, key=mtimes.get).name in ("export.json", ".export.json.crc")


def test_rerunning_completed_export_is_noop(exported, journal):
    mtimes_before = get_file_mtimes(Path(exported.output).parent)
    run_export(journal(origins(1)), exported)
    assert get_file_mtimes(Path(exported.output).parent) == mtimes_before


def test_rewrite_replaces_files_instead_of_appending(journal, settings):
    config = settings("origin", formats=["edges"])
    run_export(journal(origins(1, 2)), config)
    files_before = set(Path(config.output).rglob("part-*"))
    run_export(journal(origins(1, 2)), config, rewrite=True)
    assert files_before.isdisjoint(Path(config.output).rglob("part-*"))
    assert len(read_text_lines(Path(config.output, "edges"))) == 2


def test_empty_journal_creates_all_table_directories(journal, settings, caplog):
    config = settings(*OBJECT_TYPES)
    with caplog.at_level(logging.WARNING):
        run_export(journal([]), config)
    assert {path.name for path in Path(config.output, "orc").iterdir()} == set(
        EXPORT_TABLES
    )
    assert "unmasked" in caplog.text


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ({"object_types": ["origin", "planet"]}, "planet"),
        ({"excluded_types": ["planet"]}, "planet"),
        ({"excluded_types": ["origin"]}, "No object type"),
        ({"formats": ["xml"]}, "xml"),
        ({"formats": ["orc", "orc"]}, "only once"),
        ({"margin": 1.5}, "margin"),
        ({"with_data": True}, "blob store"),
    ],
)
def test_rejects_invalid_settings_before_writing(
    journal, settings, tmp_path, options, complaint
):
    with pytest.raises(ValueError, match=complaint):
        run_export(journal(origins(1)), settings("origin", **options))
    assert not list(tmp_path.iterdir())


def test_rejects_sensitive_output_nested_in_output(journal, tmp_path):
    with pytest.raises(ValueError, match="outside"):
        run_export(
            journal([]), ExportSettings("test", str(tmp_path), str(tmp_path / "inner"))
        )


def test_rejects_output_with_unrelated_files_without_modifying_it(journal, tmp_path):
    (tmp_path / "orc" / "origin").mkdir(parents=True)
    (tmp_path / "orc" / "origin" / "precious").write_text("keep")
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(FolderInUseError):
        run_export(journal(origins(1)), ExportSettings("test", str(tmp_path)))
    assert get_file_mtimes(tmp_path) == mtimes_before


class FailAfterRevisionsWriter(OrcFormat):
    def write(self, object_type, objects, folder):
        super().write(object_type, objects, folder)
        if object_type == "revision":
            raise OSError("disk full")


def test_resumed_export_uses_original_offset_bounds(spark, journal, settings):
    types = ("origin", "revision")
    config = settings("origin", "revision")
    with pytest.raises(OSError):
        failing_config = settings(*types, formats=[FailAfterRevisionsWriter()])
        run_export(journal(origins(1) + revisions(1, 2)), failing_config)
    assert read_manifest(spark, config.output) is None
    with pytest.raises(FileNotFoundError):
        read_committed_offsets(spark, config.output)
    origin_mtimes = get_file_mtimes(Path(config.output, "orc", "origin"))
    start_marker = json.loads(
        Path(config.output, "_state/stamps/start.json").read_text()
    )

    extended_journal = journal(origins(1, 2) + revisions(1, 2, 3))
    with pytest.raises(FolderInUseError):
        run_export(extended_journal, settings(*types, export_id="another"))
    with pytest.raises(ValueError, match="was started with"):
        run_export(extended_journal, settings(*types, formats=["edges"]))
    manifest = run_export(extended_journal, config)

    assert get_file_mtimes(Path(config.output, "orc", "origin")) == origin_mtimes
    assert read_exported_column(spark, config, "revision_history", "id") == sorted(
        [digest(1), digest(2)] * 2
    )
    assert manifest["offsets"] == {"origin": {"0": [1, 2]}, "revision": {"0": [1, 3]}}
    assert manifest["export_start"] == start_marker["started_at"]


def test_failed_rewrite_leaves_export_incomplete(spark, journal, settings):
    source = journal(revisions(1))
    config = settings("revision")
    run_export(source, config)
    with pytest.raises(OSError):
        run_export(
            source,
            settings("revision", formats=[FailAfterRevisionsWriter()]),
            rewrite=True,
        )
    assert read_manifest(spark, config.output) is None
    run_export(source, config)
    assert read_exported_column(spark, config, "revision", "id") == [digest(1)]


def test_incremental_export_starts_from_committed_offsets(
    spark, journal, settings, tmp_path
):
    first_config = settings("origin")
    run_export(journal(origins(10, 20)), first_config)
    second_config = ExportSettings(
        "next", str(tmp_path / "next"), object_types=["origin"], formats=["orc"]
    )
    committed = read_committed_offsets(spark, first_config.output)
    manifest = run_export(
        journal(origins(10, 20, 30)), second_config, committed=committed
    )
    assert read_exported_column(spark, second_config, "origin", "url") == ["url30"]
    assert manifest["flavor"] == "incremental"
    assert rows(read_committed_offsets(spark, second_config.output)) == [
        ("next", "origin", 0, 31)
    ]


def test_margin_is_exact_for_large_offsets(frame):
    large_offset = 2**62 + 19
    offset_ranges = frame(
        [("origin", 0, 5, large_offset)],
        "topic string, partition_id bigint, low bigint, hi bigint",
    )
    committed = frame(
        [("origin", 0, large_offset)],
        "topic string, partition_id bigint, committed_offset bigint",
    )
    assert plan_bounds(offset_ranges, committed, 0.95).rows() == [
        ("origin", 0, large_offset * 95 // 100, large_offset)
    ]
    assert plan_bounds(offset_ranges, committed, 0).rows() == []


@pytest.mark.parametrize("limit", [1, 2, 10000])
def test_relation_files_are_copartitioned_with_capped_main_files(
    spark, journal, settings, limit
):
    config = settings("revision", formats=[OrcFormat({"revision": limit})])
    run_export(journal(revisions(*range(5))), config)

    groups = defaultdict(dict)
    for path in Path(config.output, "orc").glob("*/group_id=*/*.orc"):
        table_name, group = path.parts[-3:-1]
        assert table_name not in groups[group]
        groups[group][table_name] = Counter(
            pyarrow.orc.read_table(path)["id"].to_pylist()
        )
    assert len(groups) == -(-5 // limit)
    for tables in groups.values():
        assert tables["revision"].total() <= limit
        assert tables["revision_history"] == tables["revision"] + tables["revision"]

    index = [
        json.loads(line)
        for line in read_text_lines(Path(config.output, "meta", "files"))
    ]
    indexed_files = {
        (f"group_id={f['group_id']}", f["table_name"], f["tool_version"]) for f in index
    }
    assert indexed_files == {
        (group, name, __version__) for group in groups for name in groups[group]
    }
    assert rows(check_file_groups(spark, config.output, ["revision"])) == [
        ("revision", 5, len(groups), min(limit, 5), 0),
        ("revision_extra_headers", 0, 0, 0, 0),
        ("revision_history", 10, len(groups), 2 * min(limit, 5), 0),
    ]


def test_check_file_groups_counts_misplaced_rows(spark, frame, tmp_path):
    snapshots = frame([("a", "g1"), ("b", "g2")], "id string, group_id string")
    snapshots.write.orc(str(tmp_path / "orc" / "snapshot"), partitionBy="group_id")
    branches = frame(
        [("a", "g1"), ("b", "g1"), ("b", "g1")], "snapshot_id string, group_id string"
    )
    branches.write.orc(
        str(tmp_path / "orc" / "snapshot_branch"), partitionBy="group_id"
    )
    report = check_file_groups(spark, str(tmp_path), ["snapshot"])
    assert rows(report.select("table_name", "stray_rows")) == [
        ("snapshot", 0),
        ("snapshot_branch", 2),
    ]


def test_capped_export_keeps_all_rows_and_respects_file_limits(spark, data_root):
    data = data_root / "sf0.01"
    expected = dict(rows(run_sql(data, get_statement("export_full_dataset"))))
    report = rows(export_queries.export_capped_file_groups(spark, str(data)))
    assert len(report) == 6
    for table_name, row_count, _, max_file_rows, misplaced_count in report:
        assert (row_count, misplaced_count) == (expected[table_name], 0)
        assert max_file_rows <= export_queries.ROWS_PER_FILE.get(table_name, row_count)


def test_relation_tables_cannot_be_capped():
    with pytest.raises(ValueError, match="directory_entry"):
        OrcFormat({"directory_entry": 10})


def test_contents_with_missing_blobs_are_kept_and_reported(
    spark, journal, settings, frame
):
    config = settings("content", with_data=True)
    contents = [b.make_content(1), b.make_content(2)]
    blobs = frame([(contents[0]["sha1"], b"")], "sha1 string, data binary")
    messages = [
        b.make_message("content", offset, value)
        for offset, value in enumerate(contents)
    ]
    run_export(journal(messages), config, blobs=blobs)
    assert read_exported_column(spark, config, "content", "data") == [None, b""]
    report = spark.read.orc(f"{config.output}/reports/missing_blobs")
    assert rows(report) == [(contents[1]["sha1"], digest(2))]


def test_record_failure_in_one_format_does_not_affect_others(spark, journal, settings):
    def uppercase_url(origin: dict) -> str:
        if origin["url"] == "url2":
            raise KeyError("unlucky")
        return origin["url"].upper()

    config = settings(
        "origin",
        "revision",
        formats=["orc", PythonLinesFormat("loud", ["origin"], uppercase_url)],
    )
    run_export(journal(origins(1, 2, 3) + revisions(1)), config)
    assert sorted(read_text_lines(Path(config.output, "loud"))) == ["URL1", "URL3"]
    assert read_exported_column(spark, config, "origin", "url") == [
        "url1",
        "url2",
        "url3",
    ]
    failures = spark.read.orc(f"{config.output}/failures/loud/origin")
    reported = failures.select("format_name", "log_offset", "reason")
    assert rows(reported) == [("loud", 2, "KeyError('unlucky')")]


def test_publish_copies_only_public_files_and_resumes_partial_copy(
    spark, exported, tmp_path
):
    source = Path(exported.output)
    public = tmp_path / "public place"
    expected_files = sorted(
        p.relative_to(source) for p in source.rglob("part-*") if p.stat().st_size
    )
    complete_file, truncated_file = expected_files[:2]
    for path, length in ((complete_file, None), (truncated_file, 5)):
        (public / path).parent.mkdir(parents=True, exist_ok=True)
        (public / path).write_bytes((source / path).read_bytes()[:length])

    assert publish(spark, str(source), str(public)) == len(expected_files) - 1
    visible_files = {
        p.relative_to(public)
        for p in get_file_mtimes(public)
        if not p.name.startswith(".")
    }
    assert visible_files == {*expected_files, Path("meta/export.json")}
    assert all(
        (public / path).read_bytes() == (source / path).read_bytes()
        for path in visible_files
    )
    assert publish(spark, str(source), str(public)) == 0
    assert publish(spark, str(public), str(tmp_path / "fetched")) == len(expected_files)


def test_publish_rejects_destination_in_use_and_incomplete_export(
    spark, exported, tmp_path
):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(FolderInUseError, match="precious"):
        publish(spark, exported.output, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        publish(spark, str(tmp_path), str(tmp_path / "copy"))


def test_rewritten_export_is_not_treated_as_published(
    spark, journal, settings, frame, tmp_path
):
    config = settings("origin")
    public = str(tmp_path / "public")
    run_export(journal(origins(1, 2)), config)
    publish(spark, config.output, public)
    masked = frame([(b.node("ori", "url1"),)], "line string")
    run_export(journal(origins(1, 2)), config, masked=masked, rewrite=True)
    assert read_exported_column(spark, config, "origin", "url") == ["url2"]
    with pytest.raises(FolderInUseError):
        publish(spark, config.output, public)
    with pytest.raises(FolderInUseError):
        run_release(journal(origins(1, 2)), config, public, unique_name("test"), masked)


def test_rerun_rejects_changed_with_persons_setting(journal, settings):
    run_export(journal(revisions(1)), settings("revision", with_persons=False))
    with pytest.raises(ValueError, match="was started with"):
        run_export(journal(revisions(1)), settings("revision"))


def test_staging_failure_in_one_type_leaves_others_marked_complete(
    spark, frame, settings
):
    class FailingDirectoryJournal(TableJournal):
        def read(self, bounds):
            return (
                super().read(bounds).where("assert_true(topic <> 'directory') IS NULL")
            )

    types = ("origin", "revision", "directory")
    messages = [
        *origins(1),
        *revisions(1),
        b.make_message("directory", 1, b.make_directory(1)),
    ]
    config = settings(*types)
    messages_df = frame(messages, MESSAGE_SCHEMA)
    with pytest.raises(Exception, match="directory"):
        run_export(FailingDirectoryJournal(messages_df), config)
    markers = {
        path.stem for path in Path(config.output, "_state", "stamps").glob("*.json")
    }
    assert markers & set(types) == {"origin", "revision"}
    run_export(TableJournal(messages_df), config)
    assert read_exported_column(spark, config, "directory", "id") == [digest(1)]


SAMPLE_OBJECT_TYPES = ("origin", "revision", "directory", "content")


def make_sample_messages() -> list[tuple]:
    objects = [
        b.make_message("directory", 1, b.make_directory(1)),
        b.make_message("content", 1, b.make_content(1)),
    ]
    return [*origins(1), *revisions(1), *objects]


@pytest.mark.parametrize("is_large", [False, True])
def test_journal_and_mask_are_scanned_once_for_all_types(
    spark, data_dir, settings, scans_of, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    # Synthetic edge cases: null keys, a null value, a truncated value and a null offset.
    edge_cases = [
        *((*message[:4], None, message[5]) for message in origins(3, 4)),
        b.make_message("origin", 5, None),
        b.make_message("origin", 6, '{"url": '),
        ("origin", 0, None, b.JOURNAL_START, "key", '{"url": "nowhere"}'),
    ]
    data = data_dir(
        journal_messages=[*make_sample_messages(), *origins(2), *edge_cases] * 2,
        list_lines=[("masked", line) for line in (b.node("ori", "url2"), None, "")] * 2,
    )
    config = settings(*SAMPLE_OBJECT_TYPES, "release")
    source = FileJournal(spark, f"{data}/journal_messages.parquet")
    run_export(source, config, masked=read_named_list(spark, data, "masked"))

    assert read_exported_column(spark, config, "origin", "url") == ["url1", "url3"]
    assert read_exported_column(spark, config, "revision", "id") == [digest(1)]
    assert read_exported_column(spark, config, "release", "id") == []
    quarantined = spark.read.orc(f"{config.sensitive_output}/quarantine")
    assert rows(quarantined.select("log_offset", "raw_value")) == [
        (5, None),
        (6, '{"url": '),
    ]
    assert not list(Path(config.sensitive_output).glob("scratch*"))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert (scans_of("journal_messages"), scans_of("list_lines")) == (1, 1)


@pytest.mark.parametrize(
    ("layout", "sensitive"), [(["topic"], "sensitive"), ([], None)]
)
def test_journal_is_not_copied_if_partitioned_by_topic_or_sensitive_output_is_unset(
    spark, frame, tmp_path, scans_of, layout, sensitive
):
    path = str(tmp_path / "messages")
    output = str(tmp_path / "dataset")
    frame(make_sample_messages(), MESSAGE_SCHEMA).write.parquet(
        path, partitionBy=layout
    )
    sensitive_output = sensitive and str(tmp_path / sensitive)
    run_export(
        FileJournal(spark, path),
        ExportSettings("test", output, sensitive_output, SAMPLE_OBJECT_TYPES),
    )
    assert scans_of(path) == len(SAMPLE_OBJECT_TYPES)


def test_unreadable_topic_in_unpartitioned_journal_leaves_others_marked_complete(
    spark, data_dir, settings
):
    class FailingDirectoryJournal(FileJournal):
        def read(self, bounds):
            failing_value = expr(
                "IF(topic = 'directory', raise_error('lost directory'), msg_value)"
            )
            return super().read(bounds).withColumn("msg_value", failing_value)

    path = (
        f"{data_dir(journal_messages=make_sample_messages())}/journal_messages.parquet"
    )
    config = settings(*SAMPLE_OBJECT_TYPES)
    with pytest.raises(Exception, match="lost directory"):
        run_export(FailingDirectoryJournal(spark, path), config)
    markers = {
        marker.stem for marker in Path(config.output, "_state", "stamps").glob("*.json")
    }
    assert set(SAMPLE_OBJECT_TYPES) - markers == {"directory"}
    run_export(FileJournal(spark, path), config)
    assert read_exported_column(spark, config, "directory", "id") == [digest(1)]


def test_person_only_export_does_not_stage_objects(journal, settings, monkeypatch):
    sections, original_stage = [], export.stage
    monkeypatch.setattr(
        export, "stage", lambda *args: sections.extend(args[2]) or original_stage(*args)
    )
    run_export(journal(revisions(1)), settings("revision", formats=[]))
    assert sorted(sections) == ["person", "quarantine"]


def test_exports_40_mb_messages(spark, data_dir, settings):
    # A leading digit in a text field also routes the message through the exact parser.
    payload = b64(b"m" * 30_000_000)
    config = settings("revision", "directory")
    messages = [
        b.make_message("revision", 1, b.make_revision(1, message=payload, type="1")),
        b.make_message("directory", 1, b.make_directory(1, raw_manifest=payload)),
    ]
    path = f"{data_dir(journal_messages=messages)}/journal_messages.parquet"
    run_export(TableJournal(spark.read.parquet(path)), config)
    for name, column in (("revision", "message"), ("directory", "raw_manifest")):
        df = read_orc(spark, config.output, EXPORT_TABLES[name])
        assert rows(df.selectExpr(f"length({column})")) == [(30_000_000,)]


def test_orc_edge_case_timestamps_round_trip_through_export_and_publish(
    spark, journal, settings, tmp_path
):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    dates = [
        *(datetime(1582, 10, day, 12, tzinfo=UTC) for day in (10, 15)),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
        *(epoch.replace(microsecond=micros) for micros in (0, 500_000)),
    ]
    types = ("origin_visit", "origin_visit_status", "release", "revision")
    messages = []
    for offset, date in enumerate(dates):
        seconds = int((date.replace(microsecond=0) - epoch).total_seconds())
        git_date = b.make_git_date(seconds, date.microsecond)
        visit = b.make_visit_status("url", date=date.isoformat())
        values = (
            visit,
            visit,
            b.make_release(1, date=git_date),
            b.make_revision(1, date=git_date),
        )
        messages += [
            b.make_message(t, offset, value)
            for t, value in zip(types, values, strict=True)
        ]
    config = settings(*types)
    public = str(tmp_path / "public")
    run_export(journal(messages), config)
    publish(spark, config.output, public)
    for name in types:
        actual = rows(read_orc(spark, public, EXPORT_TABLES[name]).select("date"))
        assert actual == [(date,) for date in dates]


def test_custom_node_prefix_and_zstd_graph_files(
    spark, journal, settings, frame, caplog
):
    config = settings("origin", formats=[GraphFormat(ZSTD)])
    masked = frame(
        [(f"other:22:ori:{digest('url1')}",), (b.node("ori", "url2"),)], "line string"
    )
    spark.conf.set(NODE_PREFIX_SETTING, "other:22:")
    try:
        run_export(journal(origins(1, 2)), config, masked=masked)
    finally:
        spark.conf.unset(NODE_PREFIX_SETTING)
    assert list(Path(config.output, "edges").rglob("*.zst"))
    nodes = read_graph_lines(spark, f"{config.output}/edges", "nodes")
    assert rows(nodes) == [(f"other:22:ori:{digest('url2')}",)]
    assert "1 mask lines are no other:22: ids" in caplog.text
