"""Built-in export formats and the registry for custom ones.

To add a format, subclass :class:`ExportFormat`, then either pass an instance to the export or
decorate the class with :func:`register_format` and pass its name.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, format_string, lit, spark_partition_id

from graphlake.journal.rows import (
    EDGE_SOURCE_TYPES,
    build_object_edges,
    build_table_rows,
)
from graphlake.journal.screening import POSITION_COLUMNS
from graphlake.model import KIND_BY_OBJECT_TYPE, OBJECT_TYPES, get_export_tables
from graphlake.operators.ordering import row_index_in_partition
from graphlake.session import run_concurrently
from graphlake.sinks.graph_files import GZIP, format_edge_lines, write_lines
from graphlake.sinks.orc import GROUP_COLUMN, orc_writer, write_file_index, write_table
from graphlake.sources.graph_files import GRAPH_FOLDER
from graphlake.sources.tables import ORC_FOLDER
from graphlake.storage.output import OutputFolder
from graphlake.storage.scratch import store

FAILURE_COLUMN = "failure"
FAILURES_FOLDER = "failures"

_MESSAGE_COLUMNS = [*POSITION_COLUMNS, "msg_key", "owner"]


class ExportFormat(ABC):
    """Base class for export formats. Each format writes to a folder named after it."""

    name: str
    object_types: Collection[str] = OBJECT_TYPES

    def encode(self, object_type: str, objects_df: DataFrame) -> DataFrame:
        """Add the columns that :meth:`write` needs.

        Objects with a non-null ``failure`` column are recorded with that value as the reason and
        are skipped for this format only.
        """
        return objects_df

    @abstractmethod
    def write(
        self, object_type: str, objects_df: DataFrame, folder: OutputFolder
    ) -> None:
        """Write the encoded objects of one type using ``folder.save``."""

    def finish(self, folder: OutputFolder) -> None:
        """Finalize the output after all object types have been written."""


_FORMAT_REGISTRY: dict[str, Callable[[], ExportFormat]] = {}


def register_format(format_class: type[ExportFormat]) -> type[ExportFormat]:
    """Register a format class under its name."""
    _FORMAT_REGISTRY[format_class.name] = format_class
    return format_class


def resolve_formats(formats: Iterable[str | ExportFormat]) -> list[ExportFormat]:
    """Resolve format names to instances, passing existing instances through."""
    formats = list(formats)
    if unknown := [
        name
        for name in formats
        if isinstance(name, str) and name not in _FORMAT_REGISTRY
    ]:
        raise ValueError(
            f"Unknown formats: {', '.join(unknown)}; known: {', '.join(_FORMAT_REGISTRY)}"
        )
    resolved = [
        _FORMAT_REGISTRY[fmt]() if isinstance(fmt, str) else fmt for fmt in formats
    ]
    if len({fmt.name for fmt in resolved}) < len(resolved):
        raise ValueError("A format may be named only once")
    return resolved


def write_formats(
    formats: Sequence[ExportFormat],
    object_type: str,
    objects_df: DataFrame,
    folder: OutputFolder,
) -> None:
    """Write the objects of one type in every format that supports that type."""

    def write_format(fmt: ExportFormat) -> None:
        encoded_df = fmt.encode(object_type, objects_df)
        if FAILURE_COLUMN not in encoded_df.columns:
            fmt.write(object_type, encoded_df, folder)
            return
        scratch_table = store(encoded_df)
        failure = col(FAILURE_COLUMN)
        failures_df = scratch_table.frame.where(failure.isNotNull()).select(
            lit(fmt.name).alias("format_name"),
            *_MESSAGE_COLUMNS,
            failure.alias("reason"),
        )
        folder.save(orc_writer(failures_df), FAILURES_FOLDER, fmt.name, object_type)
        fmt.write(object_type, scratch_table.frame.where(failure.isNull()), folder)
        scratch_table.drop()

    applicable_formats = [fmt for fmt in formats if object_type in fmt.object_types]
    run_concurrently(folder.spark, write_format, applicable_formats)


@register_format
class OrcFormat(ExportFormat):
    """Writes the thirteen relational tables as ORC.

    ``max_rows`` limits the rows per file of main tables. A limited table is partitioned into groups
    of one file each, and an object's relation rows are written under the same group id.
    """

    name = ORC_FOLDER

    def __init__(self, max_rows: Mapping[str, int] | None = None):
        self.max_rows = dict(max_rows or {})
        for table_name, limit in self.max_rows.items():
            if table_name not in OBJECT_TYPES:
                raise ValueError(
                    f"Only main tables can have a row limit, and {table_name} is none"
                )
            if limit < 1:
                raise ValueError(
                    f"The row limit of {table_name} must be positive, not {limit}"
                )

    def write(
        self, object_type: str, objects_df: DataFrame, folder: OutputFolder
    ) -> None:
        if object_type not in self.max_rows:
            self._write_tables(object_type, objects_df, folder)
            return
        file_number = floor(row_index_in_partition() / self.max_rows[object_type])
        group_id = format_string("p%05d-%05d", spark_partition_id(), file_number)
        # Materialize first so all tables see the same group ids even if tasks are retried.
        scratch_table = store(objects_df.withColumn(GROUP_COLUMN, group_id))
        partitioned_df = scratch_table.frame.repartition(GROUP_COLUMN)
        self._write_tables(object_type, partitioned_df, folder, GROUP_COLUMN)
        scratch_table.drop()

    def finish(self, folder: OutputFolder) -> None:
        write_file_index(folder)

    @staticmethod
    def _write_tables(
        object_type: str,
        objects_df: DataFrame,
        folder: OutputFolder,
        *extra_columns: str,
    ) -> None:
        run_concurrently(
            folder.spark,
            lambda table: write_table(
                build_table_rows(objects_df, table, extra_columns), table, folder
            ),
            get_export_tables(object_type),
        )


@register_format
class GraphFormat(ExportFormat):
    """Writes node and edge lines under ``edges/<source node type>/{nodes,edges}``."""

    name = GRAPH_FOLDER
    object_types = {*KIND_BY_OBJECT_TYPE, *EDGE_SOURCE_TYPES}

    def __init__(self, codec: str = GZIP):
        self.codec = codec

    def write(
        self, object_type: str, objects_df: DataFrame, folder: OutputFolder
    ) -> None:
        if object_type in KIND_BY_OBJECT_TYPE:
            nodes_df = objects_df.select("owner")
            write_lines(
                nodes_df, folder, self.name, object_type, "nodes", codec=self.codec
            )
        if object_type in EDGE_SOURCE_TYPES:
            source_type = (
                "origin" if object_type == "origin_visit_status" else object_type
            )
            edges_df = format_edge_lines(build_object_edges(objects_df, object_type))
            write_lines(
                edges_df, folder, self.name, source_type, "edges", codec=self.codec
            )


@register_format
class LedgerFormat(ExportFormat):
    """Records lineage: the journal message that each exported object came from."""

    name = "ledger"

    def write(
        self, object_type: str, objects_df: DataFrame, folder: OutputFolder
    ) -> None:
        lineage_df = objects_df.select(*_MESSAGE_COLUMNS).withColumnRenamed(
            "owner", "node_id"
        )
        folder.save(orc_writer(lineage_df, bloom=["node_id"]), self.name, object_type)


class PythonLinesFormat(ExportFormat):
    """Writes one text line per object using a Python function, for logic Spark SQL cannot express.

    ``render`` receives the object as a dictionary. If it raises, only that object is skipped.
    """

    def __init__(
        self, name: str, object_types: Collection[str], render: Callable[[dict], str]
    ):
        self.name = name
        self.object_types = object_types
        self._render = render

    def encode(self, object_type: str, objects_df: DataFrame) -> DataFrame:
        render = self._render

        def try_render(record: dict) -> tuple[str | None, str | None]:
            try:
                return render(record).encode().decode(), None
            except Exception as error:
                return None, repr(error)

        def render_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                results = [try_render(record) for record in batch.to_pylist()]
                lines = pa.array([line for line, _ in results], pa.string())
                failures = pa.array([failure for _, failure in results], pa.string())
                rendered_batch = batch.select(_MESSAGE_COLUMNS).append_column(
                    "line", lines
                )
                yield rendered_batch.append_column(FAILURE_COLUMN, failures)

        message_schema = objects_df.select(*_MESSAGE_COLUMNS).schema.toDDL()
        return objects_df.mapInArrow(
            render_batches, f"{message_schema}, line string, {FAILURE_COLUMN} string"
        )

    def write(
        self, object_type: str, objects_df: DataFrame, folder: OutputFolder
    ) -> None:
        write_lines(objects_df.select("line"), folder, self.name, object_type)
