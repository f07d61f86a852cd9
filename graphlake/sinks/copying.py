"""Distributed byte-for-byte file copy."""

import posixpath
import shutil
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlake.storage import files

_BUFFER_BYTES = 8 << 20


def copy_files(paths_df: DataFrame, source: str, destination: str) -> int:
    """Copy each relative ``path`` from source to destination and return the number of files copied."""
    spark = paths_df.sparkSession
    source_uri, destination_uri = (
        files.to_arrow_uri(spark, f) for f in (source, destination)
    )

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source_fs, source_root = fs.FileSystem.from_uri(source_uri)
        target_fs, target_root = fs.FileSystem.from_uri(destination_uri)
        for batch in batches:
            for path in batch["path"].to_pylist():
                target_path = posixpath.join(target_root, path)
                target_fs.create_dir(posixpath.dirname(target_path))
                with (
                    source_fs.open_input_file(
                        posixpath.join(source_root, path)
                    ) as reader,
                    target_fs.open_output_stream(
                        target_path, compression=None
                    ) as writer,
                ):
                    shutil.copyfileobj(reader, writer, _BUFFER_BYTES)
            yield pa.record_batch({"copied": [batch.num_rows]})

    partitioned_df = paths_df.select("path").repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return (
        partitioned_df.mapInArrow(copy_partition, "copied bigint")
        .agg(F.sum("copied"))
        .first()[0]
        or 0
    )
