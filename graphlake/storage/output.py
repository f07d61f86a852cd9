"""Output directories that are owned by a single, resumable run."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrameWriter, SparkSession

from graphlake.model import Table
from graphlake.session import run_concurrently
from graphlake.storage import files
from graphlake.storage.scratch import new_scratch_path, unique_name

STATE_FOLDER = "_state"


class FolderInUseError(ValueError):
    """Raised when the output directory contains files that this run did not write."""


@dataclass(frozen=True)
class OutputFolder:
    """An output directory whose contents were all written under one run id.

    A resumed run overwrites its incomplete tables. This cannot clobber another run's files, because
    :meth:`claim` only accepts a directory that is empty or marked with this run's id.
    """

    spark: SparkSession
    root: str
    part: str = ""

    @classmethod
    def claim(cls, spark: SparkSession, root: str, run_id: str) -> Self:
        """Claim an empty directory for ``run_id``, or reopen one that this run already owns."""
        marker_path = files.join(root, STATE_FOLDER, "run.json")
        marker = files.read_json(spark, marker_path)
        if marker is None:
            if not files.is_missing_or_empty(spark, root):
                raise FolderInUseError(f"{root} is not empty; choose a new folder")
            files.write_json(spark, marker_path, {"run_id": run_id})
        elif marker["run_id"] != run_id:
            raise FolderInUseError(
                f"{root} belongs to {marker['run_id']!r}, not to {run_id!r}"
            )
        return cls(spark, str(root))

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str, root: str | None = None) -> Self:
        """Start a new run in the empty directory ``root``, or in a new scratch directory."""
        return cls.claim(
            spark, root or new_scratch_path(spark, prefix), unique_name(prefix)
        )

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, root: str | None = None
    ) -> Self:
        """Like :meth:`fresh`, but resume the job when called again with the same ``root``."""
        return cls.claim(spark, root or new_scratch_path(spark, job_name), job_name)

    def path(self, *segments: str) -> str:
        """Build a path under this directory."""
        return files.join(self.root, *segments)

    def for_part(self, key: str, value: object) -> Self:
        """Return a copy that writes each table to its ``<key>=<value>`` partition directory."""
        return replace(self, part=f"{key}={value}")

    def save(self, writer: DataFrameWriter, name: str, *segments: str) -> None:
        """Write a table, overwriting any output from an earlier attempt of this run."""
        writer.mode("overwrite").save(self.path(name, *segments, self.part))

    def stamp(self, step: str, result: dict | None = None) -> None:
        """Write a step's completion marker."""
        files.write_json(self.spark, self._stamp_path(step), result or {})

    def revoke(self, step: str) -> None:
        """Invalidate a step's completion marker so that the step runs again."""
        files.write_json(self.spark, self._stamp_path(step), None)

    def is_stamped(self, step: str) -> bool:
        """Return whether a step is marked complete."""
        return files.read_json(self.spark, self._stamp_path(step)) is not None

    def once(self, step: str, action: Callable[[], dict | None]) -> dict:
        """Run a step unless it is already complete, and return its recorded result."""
        result = files.read_json(self.spark, self._stamp_path(step))
        if result is None:
            result = action() or {}
            self.stamp(step, result)
        return result

    def once_each(
        self, tables: Iterable[Table], write_table: Callable[[Table], dict | None]
    ) -> list[dict]:
        """Write tables concurrently, tracking each as a separate step."""
        return run_concurrently(
            self.spark,
            lambda table: self.once(table.name, lambda: write_table(table)),
            tables,
        )

    def _stamp_path(self, step: str) -> str:
        return self.path(STATE_FOLDER, "stamps", f"{step}.json")
