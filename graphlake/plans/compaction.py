"""Compact a dataset's small ORC files into files of a target size."""

import logging
import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs, orc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from graphlake.model import DATASET_TABLES, Table
from graphlake.operators.frames import create_local_df
from graphlake.session import run_concurrently
from graphlake.sinks.orc import write_table
from graphlake.sources.tables import ORC_FOLDER, list_files, read_orc
from graphlake.storage import files
from graphlake.storage.output import OutputFolder

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 512 << 20

_REPORT_METRICS = ("files_before", "files_after", "total_bytes", "max_file_bytes")


def compact_dataset(
    spark: SparkSession,
    root: str,
    output: str,
    target_bytes: int = TARGET_FILE_BYTES,
    tables: Iterable[Table] = DATASET_TABLES.values(),
) -> DataFrame:
    """Copy the tables under ``root`` into files near the target size and return per-table metrics.

    Nothing is written if any file's schema differs from that of its table's first file. Rows are
    copied unchanged, the input is never modified, and a rerun skips completed tables.
    """
    if target_bytes < 1:
        raise ValueError(f"The target size must be positive, not {target_bytes}")
    if files.is_within(spark, output, root):
        raise ValueError("The output folder must lie outside the dataset")
    tables = list(tables)
    run_concurrently(spark, lambda table: _check_schemas(spark, root, table), tables)
    folder = OutputFolder.for_job(spark, "compaction", output)
    metrics = folder.once_each(
        tables, lambda table: _compact_table(root, table, folder, target_bytes)
    )
    report = [
        (t.name, *map(m.get, _REPORT_METRICS))
        for t, m in zip(tables, metrics, strict=True)
    ]
    schema = ", ".join(
        ["table_name string", *(f"{name} bigint" for name in _REPORT_METRICS)]
    )
    return create_local_df(spark, report, schema)


def _check_schemas(spark: SparkSession, root: str, table: Table) -> None:
    """Validate that all of a table's files share one schema with the expected columns.

    Footers are read on the executors. The driver collects only the first file of each distinct
    schema, for at most two schemas.
    """
    path = files.join(root, ORC_FOLDER, table.name)
    uri = files.to_arrow_uri(spark, path)

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = fs.FileSystem.from_uri(uri)
        for name in (name for batch in batches for name in batch["path"].to_pylist()):
            with file_system.open_input_file(f"{folder}/{name}") as file:
                fields = [
                    [field.name, str(field.type)] for field in orc.ORCFile(file).schema
                ]
            yield pa.record_batch({"path": [name], "fields": [fields]})

    footers_df = list_files(spark, path).mapInArrow(
        read_footers, "path string, fields array<array<string>>"
    )
    schemas = (
        footers_df.groupBy("fields")
        .agg(F.min("path").alias("path"))
        .orderBy("path")
        .take(2)
    )
    if len(schemas) > 1:
        first, mismatched = schemas
        raise ValueError(
            f"{path}/{mismatched.path} has {mismatched.fields}, but {first.path} has {first.fields}"
        )
    if schemas and [name for name, _ in schemas[0].fields] != table.columns:
        raise ValueError(
            f"{path}/{schemas[0].path} does not have the columns of {table.name}"
        )


def _compact_table(
    root: str, table: Table, folder: OutputFolder, target_bytes: int
) -> dict:
    """Compact one table and return its file metrics.

    Coalescing adjacent files avoids a shuffle and preserves data locality. File sizes are only
    known after writing, so if they miss the target by more than a factor of two, the table is
    repartitioned evenly and rewritten, with the partition count derived from the measured size.
    """
    spark = folder.spark
    df = read_orc(spark, root, table)
    input_stats = _get_file_size_stats(spark, root, table)
    num_partitions = max(1, math.ceil(input_stats.total / target_bytes))
    partitioned_df = df.coalesce(num_partitions)
    attempted_counts = set()
    while True:
        write_table(partitioned_df, table, folder)
        output_stats = _get_file_size_stats(spark, folder.root, table)
        is_oversized = output_stats.largest > 2 * target_bytes
        if (
            not is_oversized
            and output_stats.files <= 1 + 2 * output_stats.total / target_bytes
        ):
            break
        num_partitions = math.ceil(output_stats.total / target_bytes)
        if num_partitions in attempted_counts:
            logger.warning(
                "%s has rows too large for files of %d bytes", table.name, target_bytes
            )
            break
        attempted_counts.add(num_partitions)
        partitioned_df = df.repartition(num_partitions).sortWithinPartitions(
            table.columns[0]
        )
    return dict(zip(_REPORT_METRICS, (input_stats.files, *output_stats), strict=True))


def _get_file_size_stats(spark: SparkSession, root: str, table: Table) -> Row:
    files_df = list_files(spark, files.join(root, ORC_FOLDER, table.name))
    agg_exprs = (
        "count(*) AS files",
        "nvl(sum(size), 0) AS total",
        "nvl(max(size), 0) AS largest",
    )
    return files_df.selectExpr(*agg_exprs).first()
