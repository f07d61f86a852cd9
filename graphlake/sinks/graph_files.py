"""Write the graph as text files."""

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws

from graphlake.functions.binary import to_base64
from graphlake.storage import files
from graphlake.storage.output import OutputFolder

GZIP = "gzip"
ZSTD = "zstd"
UNCOMPRESSED = "none"

ID_LIST_FOLDER = "lists/node_ids"


def format_edge_lines(edges_df: DataFrame) -> DataFrame:
    """Format each edge as ``<src> <dst> [<base64 name>] [<perms>]``."""
    fields = {"src": "src", "dst": "dst", "name": to_base64("name"), "perms": "perms"}
    available_fields = (
        field for name, field in fields.items() if name in edges_df.columns
    )
    return edges_df.select(concat_ws(" ", *available_fields).alias("line"))


def write_lines(
    lines_df: DataFrame, folder: OutputFolder, *path_parts: str, codec: str = GZIP
) -> None:
    """Write a single-column DataFrame as text. If it is sorted, file name order matches row order."""
    if codec == ZSTD:
        folder.save(lines_df.limit(0).write.format("text"), *path_parts)
        write_zstd_lines(lines_df, folder.path(*path_parts, folder.part), ".txt")
    else:
        folder.save(
            lines_df.write.format("text").option("compression", codec), *path_parts
        )


def write_zstd_lines(lines_df: DataFrame, path: str, extension: str) -> None:
    """Write one ``part-<partition id><extension>.zst`` file per partition into ``path``.

    Spark's built-in writer would require the Hadoop native library. Each file is written under a
    temporary name and renamed once complete, so task retries are idempotent.
    """
    uri = files.to_arrow_uri(lines_df.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        file_name = f"part-{TaskContext.get().partitionId():07d}{extension}.zst"
        temp_path = posixpath.join(root, f".{uuid.uuid4().hex}")
        with file_system.open_output_stream(temp_path, compression=ZSTD) as stream:
            for batch in batches:
                stream.write(b"".join(batch["line"].to_pylist()))
        file_system.move(temp_path, posixpath.join(root, file_name))
        yield pa.record_batch({"name": [file_name]})

    files.make_folder(lines_df.sparkSession, path)
    terminated_lines_df = lines_df.toDF("line").selectExpr(
        r"binary(concat_ws('', line, '\n')) AS line"
    )
    terminated_lines_df.mapInArrow(write_partition, "name string").count()


def write_id_list(node_ids_df: DataFrame, folder: OutputFolder) -> None:
    """Write already distinct node ids in byte order, as the id list for building a subdataset."""
    write_lines(
        node_ids_df.orderBy(*node_ids_df.columns),
        folder,
        ID_LIST_FOLDER,
        codec=UNCOMPRESSED,
    )
