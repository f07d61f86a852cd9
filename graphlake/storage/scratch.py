"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, protects it against executor loss and gives Spark
accurate size statistics for choosing between a broadcast join and a shuffle join.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from graphlake.storage import files

_WRITE_OPTIONS = {
    # Spark sizes tasks and broadcasts by bytes on disk. Dictionary encoding can shrink millions of
    # rows to almost nothing, which would make Spark underestimate their in-memory size.
    "parquet.enable.dictionary": False,
    "maxRecordsPerFile": 1_000_000,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}
# Paths of the scratch tables created in the innermost scope.
_scratch_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary one, which ends with it.
    """
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="graphlake-")
    context.setCheckpointDir(temp_dir)
    _delete_on_exit(spark, temp_dir)
    return context.getCheckpointDir()


def unique_name(purpose: str) -> str:
    """Generate a unique name suitable for a directory, database or view."""
    return f"{purpose}_{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the scratch root."""
    return files.join(get_scratch_root(spark), "graphlake", unique_name(purpose))


@dataclass(frozen=True)
class ScratchTable:
    """A scratch table created by :func:`store`, with the metrics observed during the write."""

    frame: DataFrame
    rows: int
    metrics: dict[str, Any]
    _path: str

    def drop(self) -> None:
        """Delete the table's files. ``frame`` must not be read afterwards."""
        _delete_path(self.frame.sparkSession, self._path)


def store(
    frame: DataFrame,
    *,
    under: str | None = None,
    partition_by: Sequence[str] = (),
    compact: bool = False,
    **metrics: Column,
) -> ScratchTable:
    """Write ``frame`` to a new scratch table that persists until it is dropped or Spark exits.

    ``metrics`` are aggregates to compute during the write. ``under`` overrides the parent
    directory, for data that must stay in a restricted location. ``compact`` uses slower but
    stronger compression (zstd), for tables as large as the input.
    """
    observation = Observation()
    metric_columns = [column.alias(name) for name, column in metrics.items()]
    observed_df = frame.observe(
        observation, expr("count(*) AS row_count"), *metric_columns
    )
    stored_df, path = _write(
        observed_df, under, partition_by, "zstd" if compact else None
    )
    metric_values = observation.get
    return ScratchTable(stored_df, metric_values.pop("row_count"), metric_values, path)


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch table so that it can be reused without recomputation."""
    stored_df, _ = _write(frame)
    return stored_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[list[str]]:
    """Track the scratch tables created in this context and drop them on exit."""
    scratch_paths: list[str] = []
    token = _scratch_scope.set(scratch_paths)
    try:
        yield scratch_paths
    finally:
        _scratch_scope.reset(token)
        for path in scratch_paths:
            _delete_path(spark, path)


def store_result(spark: SparkSession, job: Callable[[], DataFrame]) -> ScratchTable:
    """Store the result of ``job`` and drop its intermediate scratch tables."""
    with scratch_scope(spark) as scratch_paths:
        result = store(job())
        scratch_paths.remove(result._path)
    _register_in_scope(result._path)
    return result


def read_scratch_tables(tables: Sequence[ScratchTable]) -> DataFrame:
    """Read scratch tables that share a schema in a single scan."""
    first_df = tables[0].frame
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(t._path for t in tables)
    )


def _write(
    frame: DataFrame,
    under: str | None = None,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> tuple[DataFrame, str]:
    spark = frame.sparkSession
    path = (
        files.join(under, unique_name("scratch"))
        if under
        else new_scratch_path(spark, "scratch")
    )
    writer = frame.write.options(**_WRITE_OPTIONS)
    writer.parquet(path, "errorifexists", list(partition_by) or None, compression=codec)
    _delete_on_exit(spark, path)
    _register_in_scope(path)
    return spark.read.schema(frame.schema).parquet(path), path


def _register_in_scope(path: str) -> None:
    if (scratch_paths := _scratch_scope.get()) is not None:
        scratch_paths.append(path)


def _delete_on_exit(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)


def _delete_path(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)
