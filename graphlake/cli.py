"""Command-line interface. Each subcommand passes its arguments to one library job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from graphlake.functions.binary import to_display_types
from graphlake.graph import queries as graph_queries
from graphlake.journal import queries as journal_queries
from graphlake.model import (
    DATASET_TABLES,
    EXPORT_TABLES,
    OBJECT_TYPES,
    Table,
    get_export_tables,
)
from graphlake.plans import dataset_queries, export_queries
from graphlake.plans.compaction import TARGET_FILE_BYTES, compact_dataset
from graphlake.plans.export import ExportSettings, read_committed_offsets, run_export
from graphlake.plans.graph_lists import sort_graph
from graphlake.plans.imports import import_blobs, import_graph
from graphlake.plans.manifest import read_manifest
from graphlake.plans.release import publish
from graphlake.plans.subdataset import build_subdataset, get_subdataset_tables
from graphlake.session import build_session
from graphlake.sinks import catalog
from graphlake.sinks.csv import QueryError, query_to_csv
from graphlake.sinks.formats import GraphFormat, OrcFormat
from graphlake.sinks.graph_files import GZIP, UNCOMPRESSED, ZSTD
from graphlake.sources.blobs import read_blob_folder
from graphlake.sources.journal import FileJournal, KafkaJournal
from graphlake.sources.lists import read_list
from graphlake.sources.tables import read_orc
from graphlake.storage.output import OutputFolder
from graphlake.storage.scratch import new_scratch_path, unique_name
from graphlake.streaming import queries as stream_queries
from graphlake.streaming.export import StreamExport
from graphlake.studies import queries as study_queries

QUERY_MODULES = (
    export_queries,
    dataset_queries,
    journal_queries,
    graph_queries,
    study_queries,
    stream_queries,
)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public queries that require only ``spark`` and ``data_dir``, keyed by name."""

    def get_required_params(function: Callable) -> list[str]:
        parameters = inspect.signature(function).parameters.values()
        return [param.name for param in parameters if param.default is param.empty]

    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and get_required_params(function) == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("graphlake").setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    try:
        options.command(spark, options)
    except (
        ValueError,
        FileNotFoundError,
        QueryError,
        catalog.IncompleteDatabaseError,
    ) as error:
        raise SystemExit(f"graphlake: {error}") from error


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replay a journal into a dataset, or resume an interrupted export."""
    orc_format = OrcFormat({table: int(limit) for table, limit in options.max_rows})
    formats_by_name = {
        fmt.name: fmt for fmt in (orc_format, GraphFormat(options.codec))
    }
    settings = ExportSettings(
        export_id=options.export_id,
        output=options.output,
        sensitive_output=options.sensitive_output,
        object_types=options.types,
        excluded_types=options.exclude,
        formats=[formats_by_name.get(name, name) for name in options.formats],
        margin=options.margin,
        drop_review_branches=options.drop_review_branches,
        with_data=bool(options.blobs or options.blob_folder),
    )
    masked_ids = read_list(spark, options.masked) if options.masked else None
    blobs = spark.read.parquet(options.blobs) if options.blobs else None
    if options.blob_folder:
        blobs = read_blob_folder(spark, options.blob_folder)
    journal = FileJournal(spark, options.journal)
    committed_offsets = (
        read_committed_offsets(spark, options.after) if options.after else None
    )
    if options.brokers:
        journal = KafkaJournal(spark, options.brokers, options.journal)
        if options.after_group:
            committed_offsets = journal.committed(
                options.after_group, settings.chosen_types
            )
    elif options.after_group:
        raise ValueError("Only a Kafka journal has consumer groups")
    if options.stream:
        StreamExport(journal, settings, masked_ids, blobs).drain(journal.stream())
        return
    run_export(
        journal, settings, masked=masked_ids, committed=committed_offsets, blobs=blobs
    )


def _sort_graph(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn node and edge files into sorted lists with counts."""
    output = OutputFolder.claim(spark, options.output, "sort-graph")
    sort_graph(spark, options.graph, output, options.codec)


def _import_graph(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load node and edge files into ORC tables."""
    import_graph(spark, options.graph, options.output)


def _import_blobs(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a folder of individual files into a blob table."""
    corrupt_blobs = import_blobs(spark, options.folder, options.output).where(
        "NOT intact"
    )
    print(f"{corrupt_blobs.count()} files do not match their names")


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy a completed export to or from a public location."""
    print(f"Copied {publish(spark, options.source, options.destination)} files")


def _register(spark: SparkSession, options: argparse.Namespace) -> None:
    """Register a dataset's ORC folders as external tables."""
    tables = _list_tables_at_path(spark, options.dataset)
    catalog.register_tables(
        spark,
        options.database,
        options.dataset,
        tables,
        options.replace,
        options.database_folder,
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run SQL from a file (use - for standard input) and write the result as CSV."""
    views = {}
    if options.database:
        spark.catalog.setCurrentDatabase(options.database)
        timestamp_tables = [
            table
            for table in _list_database_tables(spark, options.database)
            if table.timestamps
        ]
        views |= catalog.open_tables(spark, options.database, timestamp_tables)
    if options.dataset:
        tables = _list_tables_at_path(spark, options.dataset)
        views |= {
            table.name: read_orc(spark, options.dataset, table) for table in tables
        }
    catalog.register_views(spark, views)
    sql = (
        sys.stdin.read()
        if options.sql_file == "-"
        else Path(options.sql_file).read_text("utf-8")
    )
    query_to_csv(spark, sql, options.output)


def _subdataset(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract the objects in an id list from a dataset's folder or database."""
    if bool(options.dataset) == bool(options.base_database):
        raise ValueError("Name either --dataset or --base-database")
    base_db = options.base_database or unique_name("base")
    if options.dataset:
        base_tables = _list_tables_at_path(spark, options.dataset)
        location = new_scratch_path(spark, "database")
        catalog.register_tables(
            spark, base_db, options.dataset, base_tables, database_folder=location
        )
    tables = get_subdataset_tables(_list_database_tables(spark, base_db))
    if not tables:
        raise catalog.IncompleteDatabaseError(f"{base_db} holds no dataset")
    build_subdataset(
        spark, base_db, options.id_list, options.database, options.output, tables
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite a dataset's small ORC files into files of a target size."""
    tables = _list_tables_at_path(spark, options.dataset)
    compact_dataset(
        spark, options.dataset, options.output, options.target_bytes, tables
    ).show()


def _show(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the first rows of ORC files."""
    df = spark.read.orc(options.paths, recursiveFileLookup=True)
    to_display_types(df).show(options.rows, truncate=False)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query on a folder of Parquet tables."""
    result = get_query_registry()[options.name](spark, options.data_dir)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


def _list_database_tables(spark: SparkSession, database: str) -> list[Table]:
    known_tables = DATASET_TABLES | EXPORT_TABLES
    missing_names = catalog.missing_tables(spark, database, known_tables.values())
    return [table for name, table in known_tables.items() if name not in missing_names]


def _list_tables_at_path(spark: SparkSession, path: str) -> list[Table]:
    """Return the tables in the export manifest, or the seven dataset tables if there is none."""
    manifest = read_manifest(spark, path)
    return (
        get_export_tables(*manifest["object_types"])
        if manifest
        else list(DATASET_TABLES.values())
    )


def _parse_names(text: str) -> list[str]:
    return [name.strip() for name in text.split(",")]


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="graphlake")
    parser.add_argument("--master", help="Spark master, such as local[8]")
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *positionals: str) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser.add_argument

    codec_kwargs = {
        "choices": (GZIP, ZSTD, UNCOMPRESSED),
        "default": GZIP,
        "help": "for graph text",
    }
    add_arg = add_command("export", _export)
    add_arg(
        "journal",
        help="a Parquet table of messages, or with --brokers the topics' prefix",
    )
    add_arg("output")
    add_arg("--export-id", required=True, help="give the same id again to continue")
    add_arg("--brokers", help="read from these Kafka brokers")
    add_arg(
        "--sensitive-output", help="folder for the person table and quarantined values"
    )
    add_arg("--types", type=_parse_names, default=OBJECT_TYPES)
    add_arg("--exclude", type=_parse_names, default=[])
    add_arg("--formats", type=_parse_names, default=["orc", "edges"])
    add_arg("--masked", help="text file of node ids to leave out")
    add_arg(
        "--blobs", help="Parquet table of file bytes, to be exported with the contents"
    )
    add_arg(
        "--blob-folder",
        help="the same as a folder of files that are named by their SHA-1",
    )
    add_arg("--codec", **codec_kwargs)
    add_arg(
        "--max-rows",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="TABLE=ROWS",
    )
    add_arg("--drop-review-branches", action="store_true")
    add_arg(
        "--after", metavar="EXPORT", help="read only what this earlier export did not"
    )
    add_arg(
        "--after-group", help="with --brokers, start at this consumer group's offsets"
    )
    add_arg(
        "--margin", type=float, help="start at this fraction of the earlier offsets"
    )
    add_arg(
        "--stream",
        action="store_true",
        help="add what has arrived since the last such call",
    )

    add_arg = add_command("sort-graph", _sort_graph, "graph", "output")
    add_arg("--codec", **codec_kwargs)

    add_command("import-graph", _import_graph, "graph", "output")
    add_command("import-blobs", _import_blobs, "folder", "output")
    add_command("publish", _publish, "source", "destination")

    add_arg = add_command("subdataset", _subdataset, "id_list", "database", "output")
    add_arg("--dataset", help="the folder to cut from")
    add_arg("--base-database", help="a registered dataset to cut from instead")

    add_arg = add_command("register", _register, "dataset", "database")
    add_arg("--replace", action="store_true", help="declare existing tables anew")
    add_arg(
        "--database-folder", help="location of a new database, instead of the warehouse"
    )

    add_arg = add_command("query", _query, "sql_file", "output")
    add_arg("--dataset", help="offer this folder's tables as views")
    add_arg("--database", help="look tables up in this database")

    add_arg = add_command("compact", _compact, "dataset", "output")
    add_arg("--target-bytes", type=int, default=TARGET_FILE_BYTES)

    add_arg = add_command("show", _show)
    add_arg("paths", nargs="+")
    add_arg("--rows", type=int, default=20)

    add_arg = add_command("run", _run)
    add_arg(
        "name",
        choices=sorted(get_query_registry()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    add_arg("data_dir")
    add_arg(
        "--save",
        help="write the result to this new folder as Parquet instead of showing it",
    )
    return parser
