"""Export jobs that read the journal from a folder of Parquet tables and return what they wrote.

Each job writes to ``output``, or to a new folder under the shared checkpoint folder, and resumes
there on a rerun. The ``masked`` list is applied. Binary values are returned as hex strings.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from graphlake.functions.binary import to_display_types
from graphlake.journal.persons import PERSON_TYPES
from graphlake.model import (
    EXPORT_TABLES,
    KIND_BY_OBJECT_TYPE,
    OBJECT_TYPES,
    PERSON_TABLE,
    Table,
    object_type_of,
)
from graphlake.operators.frames import create_local_df, union_all
from graphlake.plans.export import ExportSettings, run_export
from graphlake.plans.file_groups import check_file_groups
from graphlake.plans.manifest import manifest_covers, read_manifest
from graphlake.plans.release import run_release
from graphlake.sinks.catalog import open_tables
from graphlake.sinks.formats import FAILURES_FOLDER, LedgerFormat, OrcFormat
from graphlake.sinks.listings import SharedIdsFormat, read_listing
from graphlake.sinks.notes import NotesFormat
from graphlake.sinks.orc import count_rows
from graphlake.sources.graph_files import FILE_KINDS, GRAPH_FOLDER, read_graph_lines
from graphlake.sources.journal import TableJournal
from graphlake.sources.lists import read_named_list
from graphlake.sources.tables import read_orc, read_table
from graphlake.storage import files
from graphlake.storage.scratch import new_scratch_path, unique_name

ROWS_PER_FILE = {"directory": 500, "revision": 2000, "content": 10000}
HOSTING_AND_HISTORY_TYPES = (
    "origin",
    "origin_visit",
    "origin_visit_status",
    "snapshot",
    "release",
    "revision",
)


def export_journal(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    rewrite: bool = False,
    **options,
) -> ExportSettings:
    """Run an export configured by ``options`` and return its settings. Defaults to ORC format."""
    options.setdefault("formats", ["orc"])
    settings = ExportSettings.under(
        output or new_scratch_path(spark, "export"), "full", **options
    )
    blobs = read_table(spark, data_dir, "blob_store") if settings.with_data else None
    masked = read_named_list(spark, data_dir, "masked")
    run_export(
        _journal(spark, data_dir), settings, masked=masked, blobs=blobs, rewrite=rewrite
    )
    return settings


def export_full_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all ORC tables, graph files and the person table, and return row counts per table."""
    settings = export_journal(spark, data_dir, output, formats=["orc", "edges"])
    public_dfs = _read_exported_tables(spark, settings.output, EXPORT_TABLES.values())
    return count_rows(
        spark,
        public_dfs
        | _read_exported_tables(spark, settings.sensitive_output, [PERSON_TABLE]),
    )


def export_from_committed_offsets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    export_id: str = "weekly",
    margin: float = 0.95,
) -> DataFrame:
    """Export incrementally from a consumer's committed offsets and return the exported messages.

    The start offsets are rewound according to ``margin``.
    """
    root = output or new_scratch_path(spark, "export")
    settings = ExportSettings.under(
        root, export_id, formats=["orc", "ledger"], margin=margin
    )
    offsets_df = read_table(spark, data_dir, "consumer_offsets")
    run_export(
        _journal(spark, data_dir),
        settings,
        masked=read_named_list(spark, data_dir, "masked"),
        committed=offsets_df.where(col("export_id") == export_id),
    )
    return spark.read.orc(
        files.join(settings.output, LedgerFormat.name), recursiveFileLookup=True
    )


def export_selected_types(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    object_types: Iterable[str] = HOSTING_AND_HISTORY_TYPES,
    excluded_types: Iterable[str] = ("origin_visit",),
) -> DataFrame:
    """Export the selected types unmasked, and return manifest coverage and row counts per type."""
    root = output or new_scratch_path(spark, "export")
    settings = ExportSettings(
        "selected",
        root,
        None,
        tuple(object_types),
        tuple(excluded_types),
        formats=["orc"],
    )
    run_export(_journal(spark, data_dir), settings)
    manifest = read_manifest(spark, root)
    coverage = {name: manifest_covers(manifest, [name]) for name in OBJECT_TYPES}
    tables = [
        EXPORT_TABLES[name] for name, is_covered in coverage.items() if is_covered
    ]
    counts_df = count_rows(spark, _read_exported_tables(spark, root, tables)).toDF(
        "object_type", "row_count"
    )
    coverage_df = create_local_df(
        spark, coverage.items(), "object_type string, covered boolean"
    )
    return coverage_df.join(counts_df, "object_type", "left")


def export_graph_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export node and edge files without review branches, and return every line written."""
    options = {
        "formats": ["edges"],
        "drop_review_branches": True,
        "with_persons": False,
    }
    settings = export_journal(spark, data_dir, output, rewrite=True, **options)
    folder = files.join(settings.output, GRAPH_FOLDER)
    return union_all(
        read_graph_lines(spark, folder, file_kind, node_type).selectExpr(
            f"'{node_type}' AS folder", f"'{file_kind}' AS file_kind", "line"
        )
        for node_type in KIND_BY_OBJECT_TYPE
        for file_kind in FILE_KINDS
    )


def export_persons(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the restricted table that maps pseudonyms back to full names."""
    settings = export_journal(
        spark, data_dir, output, object_types=PERSON_TYPES, formats=[]
    )
    persons_df = read_orc(spark, settings.sensitive_output, PERSON_TABLE)
    return to_display_types(persons_df).select("sha256_fullname", "fullname")


def export_capped_file_groups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export three types with per-file row limits.

    Returns each table's file statistics and its number of rows in the wrong file group.
    """
    options = {
        "object_types": list(ROWS_PER_FILE),
        "formats": [OrcFormat(ROWS_PER_FILE)],
    }
    settings = export_journal(spark, data_dir, output, with_persons=False, **options)
    return check_file_groups(spark, settings.output, ROWS_PER_FILE)


def export_custom_format(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export ORC and the custom ``notes`` format, and return written and failed counts for each."""
    options = {"formats": [OrcFormat.name, NotesFormat.name], "with_persons": False}
    root = export_journal(spark, data_dir, output, **options).output
    notes, failures = {}, {}
    for topic in NotesFormat.object_types:
        notes[topic] = spark.read.json(
            files.join(root, NotesFormat.name, topic), NotesFormat.schema
        )
        failures[topic] = spark.read.orc(
            files.join(root, FAILURES_FOLDER, NotesFormat.name, topic)
        )
    tables = _read_exported_tables(
        spark, root, (EXPORT_TABLES[name] for name in OBJECT_TYPES)
    )
    orc_counts_df = count_rows(spark, tables).selectExpr(
        f"'{OrcFormat.name}'", "*", "0L"
    )
    notes_counts_df = count_rows(spark, notes).join(
        count_rows(spark, failures), "table_name"
    )
    counts_df = orc_counts_df.union(
        notes_counts_df.selectExpr(f"'{NotesFormat.name}'", "*")
    )
    return counts_df.toDF("format_name", "topic", "written_count", "failed_count")


def export_publish_and_register(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export and publish a release, register it in a new database, and return table row counts."""
    root = output or new_scratch_path(spark, "release")
    database = unique_name("release")
    run_release(
        _journal(spark, data_dir),
        ExportSettings.under(root, "release", formats=["orc"]),
        files.join(root, "public"),
        database,
        read_named_list(spark, data_dir, "masked"),
    )
    return count_rows(spark, open_tables(spark, database, EXPORT_TABLES.values()))


def export_origins(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the origin table."""
    return _export_table(spark, data_dir, output, "origin")


def export_origin_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the origin_visit table."""
    return _export_table(spark, data_dir, output, "origin_visit")


def export_visit_statuses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the origin_visit_status table."""
    return _export_table(spark, data_dir, output, "origin_visit_status")


def export_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export snapshot and snapshot_branch, and return one row per branch or empty snapshot."""
    return _export_listing(spark, data_dir, output, "snapshot")


def export_releases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the release table, with authors pseudonymised and dates repaired."""
    return _export_table(spark, data_dir, output, "release")


def export_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the revision table, with people pseudonymised and dates repaired."""
    return _export_table(spark, data_dir, output, "revision")


def export_revision_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the revision_history table, which lists each revision's parents in order."""
    return _export_table(spark, data_dir, output, "revision_history")


def export_revision_headers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the revision_extra_headers table."""
    headers_df = _export_table(spark, data_dir, output, "revision_extra_headers")
    return headers_df.toDF("id", "header_key", "header_value")


def export_directories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export directory and directory_entry, and return one row per entry or empty directory."""
    return _export_listing(spark, data_dir, output, "directory")


def export_contents_with_data(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the content table, with each file's bytes from the blob store."""
    return _export_table(spark, data_dir, output, "content", with_data=True)


def export_skipped_contents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the skipped_content table, which lists files that were seen but not archived."""
    return _export_table(spark, data_dir, output, "skipped_content")


def _journal(spark: SparkSession, data_dir: str) -> TableJournal:
    return TableJournal(read_table(spark, data_dir, "journal_messages"))


def _read_exported_tables(
    spark: SparkSession, root: str, tables: Iterable[Table]
) -> dict[str, DataFrame]:
    return {table.name: read_orc(spark, root, table) for table in tables}


def _export_table(
    spark: SparkSession, data_dir: str, output: str | None, table_name: str, **options
) -> DataFrame:
    options |= {"object_types": [object_type_of(table_name)], "with_persons": False}
    settings = export_journal(spark, data_dir, output, **options)
    return to_display_types(read_orc(spark, settings.output, EXPORT_TABLES[table_name]))


def _export_listing(
    spark: SparkSession, data_dir: str, output: str | None, object_type: str
) -> DataFrame:
    options = {
        "object_types": [object_type],
        "formats": [OrcFormat.name, SharedIdsFormat.name],
    }
    settings = export_journal(spark, data_dir, output, **options)
    return to_display_types(read_listing(spark, settings.output, object_type))
