"""Read blobs from a content-addressed folder in which each file is named by its SHA-1."""

import math
import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from graphlake.model import INPUT_TABLES
from graphlake.operators.frames import create_local_df
from graphlake.storage import files
from graphlake.storage.scratch import read_scratch_tables, store

BYTES_PER_TASK = 256 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 16 << 10
_BATCH_BYTES = 8 << 20


def read_blob_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read every file under ``folder`` as ``sha1`` and ``data`` columns.

    Executors list the folder breadth-first. Spark's built-in file source would hold the full
    listing on the driver and would skip empty files.
    """
    uri = files.to_arrow_uri(spark, folder)
    parallelism = spark.sparkContext.defaultParallelism

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        for path in _iter_paths(batches):
            if children := file_system.get_file_info(
                fs.FileSelector(posixpath.join(root, path))
            ):
                paths = [posixpath.join(path, child.base_name) for child in children]
                sizes = pa.array([child.size for child in children], pa.int64())
                yield pa.record_batch({"path": paths, "size": sizes})

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (file_system, root), blobs, buffered_bytes = fs.FileSystem.from_uri(uri), [], 0
        for path in _iter_paths(batches):
            with file_system.open_input_file(posixpath.join(root, path)) as file:
                blobs.append({"sha1": posixpath.basename(path), "data": file.read()})
            buffered_bytes += len(blobs[-1]["data"])
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(blobs)
                blobs, buffered_bytes = [], 0
        if blobs:
            yield pa.RecordBatch.from_pylist(blobs)

    levels = []
    folders_df = create_local_df(spark, [("",)], "path string")
    while not levels or levels[-1].rows > levels[-1].metrics["files"]:
        children_df = folders_df.mapInArrow(list_children, "path string, size bigint")
        read_cost = F.sum(col("size") + _OPEN_COST_BYTES)
        levels.append(store(children_df, files=count("size"), cost=read_cost))
        folders_df = (
            levels[-1].frame.where("size IS NULL").repartition(parallelism, "path")
        )
    num_tasks = math.ceil(
        sum(level.metrics["cost"] or 0 for level in levels) / BYTES_PER_TASK
    )
    files_df = (
        read_scratch_tables(levels)
        .where("size IS NOT NULL")
        .repartition(max(num_tasks, parallelism), "path")
    )
    return files_df.mapInArrow(read_files, INPUT_TABLES["blob_store"].schema)


def _iter_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["path"].to_pylist())
