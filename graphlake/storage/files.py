"""Path utilities and small-file I/O for any file system that Spark supports."""

import json
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession


def join(root: str, *segments: str) -> str:
    """Append the non-empty ``segments`` to a path or URI."""
    return "/".join([str(root).rstrip("/"), *filter(None, segments)])


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified path, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to an Arrow file system URI, for tasks that open files directly."""
    scheme, _, rest = qualify_path(spark, path).partition(":")
    return {"file": "file://", "s3a": "s3:"}.get(scheme, f"{scheme}:") + quote(
        rest, safe="/:@"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_missing_or_empty(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is missing or an empty directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        not file_system.exists(hadoop_path)
        or len(file_system.listStatus(hadoop_path)) == 0
    )


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """List the direct children of a metadata directory by name, or ``[]`` if it is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def is_within(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether ``path`` is ``directory`` or one of its descendants."""
    return f"{qualify_path(spark, path)}/".startswith(
        f"{qualify_path(spark, directory)}/"
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict | None) -> None:
    """Write a small JSON document. ``None`` reads back the same as a missing file."""
    write_text(spark, path, json.dumps(document, indent=2) + "\n")


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON document. Return ``None`` if it is missing or was truncated by a crash."""
    if not exists(spark, path):
        return None
    try:
        return json.loads(read_text(spark, path))
    except json.JSONDecodeError:
        return None
