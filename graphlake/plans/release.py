"""Dataset release pipeline: publishing, catalog registration and summary statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, exists, expr, lit, struct

from graphlake.functions.text import format_size
from graphlake.graph.links import build_graph_rows, explode_endpoints
from graphlake.model import DATASET_TABLES, get_export_tables
from graphlake.operators.frames import create_local_df, union_all
from graphlake.plans.export import ExportSettings, run_export
from graphlake.plans.manifest import (
    MANIFEST_PATH,
    manifest_covers,
    read_manifest,
    write_manifest,
)
from graphlake.sinks.catalog import register_tables
from graphlake.sinks.copying import copy_files
from graphlake.sinks.orc import FILE_INDEX_FOLDER
from graphlake.sources.journal import Journal
from graphlake.sources.tables import ORC_FOLDER, Archive, list_files
from graphlake.storage import files
from graphlake.storage.exact_dates import EXACT_DATES_FOLDER
from graphlake.storage.output import STATE_FOLDER, FolderInUseError

WHOLE_DATASET = "all"


def run_release(
    journal: Journal,
    settings: ExportSettings,
    public_root: str,
    database: str,
    masked: DataFrame | None = None,
    blobs: DataFrame | None = None,
) -> None:
    """Export and publish the dataset, then register its tables. Completed stages are skipped.

    Fails if the export was rewritten after it was published, e.g. for a takedown.
    """
    spark = journal.spark
    manifest = read_manifest(spark, public_root)
    is_published = (
        manifest_covers(manifest, settings.chosen_types)
        and manifest["export_id"] == settings.export_id
    )
    # The working folder may have been deleted. While it exists, it is the source of truth.
    if not is_published or files.exists(
        spark, files.join(settings.output, MANIFEST_PATH)
    ):
        manifest = run_export(journal, settings, masked=masked, blobs=blobs)
        publish(spark, settings.output, public_root)
    register_tables(
        spark,
        database,
        public_root,
        get_export_tables(*manifest["object_types"]),
        replace=True,
        database_folder=files.join(settings.output, STATE_FOLDER, "database"),
    )


def publish(spark: SparkSession, source: str, destination: str) -> int:
    """Copy a complete export to or from a public location and return the number of files copied.

    Only data files, the file index and exact dates are copied; the manifest is written last. Files
    that already exist with the same size are skipped, so an interrupted copy can resume.
    Nothing is deleted, so a rewritten export must be published to a new location.
    """
    manifest = read_manifest(spark, source)
    if manifest is None:
        raise FileNotFoundError(f"{source} holds no complete export")
    published_manifest = read_manifest(spark, destination)
    if (
        published_manifest is not None
        and published_manifest["export_id"] != manifest["export_id"]
    ):
        raise FolderInUseError(
            f"{destination} holds the export {published_manifest['export_id']!r}"
        )
    if published_manifest == manifest:
        return 0

    public_folders = (*manifest["formats"], FILE_INDEX_FOLDER, EXACT_DATES_FOLDER)
    public_prefixes = lit([f"{name}/" for name in public_folders])
    to_copy_df = list_files(spark, source).where(
        exists(public_prefixes, lambda prefix: col("path").startswith(prefix))
    )
    if files.exists(spark, destination):
        existing_df = list_files(spark, destination).where(col("path") != MANIFEST_PATH)
        if unexpected_file := existing_df.join(to_copy_df, "path", "anti").first():
            raise FolderInUseError(
                f"{destination} holds a file from elsewhere: {unexpected_file.path}"
            )
        to_copy_df = to_copy_df.join(existing_df, ["path", "size"], "anti")
    copied_count = copy_files(to_copy_df, source, destination)
    # An empty table with a row limit has no files, but readers still expect its folder.
    for table_name in files.list_child_names(spark, files.join(source, ORC_FOLDER)):
        files.make_folder(spark, files.join(destination, ORC_FOLDER, table_name))
    write_manifest(spark, destination, manifest)
    return copied_count


def summarise_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Return row, node and edge counts and size on disk per ORC table, plus an ``all`` total row."""
    table_names = list(DATASET_TABLES)
    endpoints_df = explode_endpoints(
        build_graph_rows(Archive.from_orc(spark, root)), "table_name"
    )
    # Aggregate twice, because a node counts once per table it appears in and once in the total.
    per_table_df = endpoints_df.groupBy("node_id", "table_name").agg(
        expr("count_if(is_owner) AS row_count"),
        expr("count_if(NOT is_owner) AS edge_count"),
    )
    per_node_df = per_table_df.groupBy("node_id").agg(
        collect_list(struct("table_name", "row_count", "edge_count")).alias("parts"),
        struct(
            lit(WHOLE_DATASET).alias("table_name"),
            F.sum("row_count").alias("row_count"),
            F.sum("edge_count").alias("edge_count"),
        ).alias("whole"),
    )
    counts_df = per_node_df.selectExpr(
        "inline(array_append(parts, whole))", "1L AS node_count"
    )
    sizes_df = list_files(spark, files.join(root, ORC_FOLDER)).selectExpr(
        "substring_index(path, '/', 1) AS folder", "size AS size_bytes"
    )
    sizes_df = sizes_df.where(col("folder").isin(table_names)).selectExpr(
        f"explode(array(folder, '{WHOLE_DATASET}')) AS table_name", "size_bytes"
    )
    names_df = create_local_df(
        spark, [(name,) for name in (*table_names, WHOLE_DATASET)], "table_name string"
    )
    metric_columns = ("row_count", "node_count", "edge_count", "size_bytes")
    return (
        union_all([names_df, counts_df, sizes_df])
        .groupBy("table_name")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_columns))
        .withColumn("size_text", format_size("size_bytes"))
    )
