"""Offset ranges for an export, pinned at startup so that a restart reads the same messages."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lit,
    when,
)

from graphlake.model import OBJECT_TYPES, resolve_types
from graphlake.operators.frames import create_local_df
from graphlake.storage import files

PARTITION_KEY = ["topic", "partition_id"]
RANGE_SCHEMA = "topic string, partition_id bigint, lo bigint, hi bigint"


@dataclass(frozen=True)
class Bounds:
    """The half-open offset range ``[lo, hi)`` for each object type and partition.

    Holds one entry per journal partition, regardless of the number of messages.
    """

    ranges: dict[str, dict[int, tuple[int, int]]]

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, object_types: Iterable[str]
    ) -> Self:
        """Load bounds written by :meth:`save`."""
        ranges = {}
        for object_type in object_types:
            saved = files.read_json(spark, files.join(folder, f"{object_type}.json"))
            if saved is None:
                raise FileNotFoundError(f"{folder} holds no bounds for {object_type}")
            ranges[object_type] = {
                int(key): tuple(offset_range) for key, offset_range in saved.items()
            }
        return cls(ranges)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write one JSON document per object type, referencing types before referenced ones."""
        for object_type in resolve_types(self.ranges):
            path = files.join(folder, f"{object_type}.json")
            files.write_json(spark, path, self.ranges[object_type])

    def only(self, object_types: Iterable[str]) -> "Bounds":
        """Return the bounds for the given object types only."""
        return Bounds({name: self.ranges[name] for name in object_types})

    def rows(self) -> list[tuple[str, int, int, int]]:
        """Return the ranges as tuples matching ``RANGE_SCHEMA``."""
        return [
            (topic, partition, lo, hi)
            for topic, ranges in self.ranges.items()
            for partition, (lo, hi) in ranges.items()
        ]

    def volume(self) -> int:
        """Return the total number of offsets to replay."""
        return sum(hi - lo for _, _, lo, hi in self.rows())

    def restrict(self, messages: DataFrame) -> DataFrame:
        """Filter messages to the bounds, pushing each topic's minimum offset down to the scan."""
        offset = col("log_offset")
        pushdown_filters = [
            (col("topic") == topic) & (offset >= min(lo for lo, _ in ranges.values()))
            for topic, ranges in self.ranges.items()
            if ranges
        ]
        ranges = create_local_df(messages.sparkSession, self.rows(), RANGE_SCHEMA)
        return (
            messages.where(reduce(or_, pushdown_filters, lit(False)))
            .join(broadcast(ranges), PARTITION_KEY)
            .where("log_offset >= lo AND log_offset < hi")
            .select(*messages.columns)
        )


def get_partition_offset_ranges(
    messages: DataFrame, object_types: Sequence[str] = OBJECT_TYPES
) -> DataFrame:
    """Return each partition's minimum offset, ``low``, and exclusive end offset, ``hi``."""
    return (
        messages.where(col("topic").isin(*object_types))
        .groupBy(*PARTITION_KEY)
        .agg(F.min("log_offset").alias("low"), (F.max("log_offset") + 1).alias("hi"))
    )


def validate_margin(margin: float | None) -> None:
    """Raise ``ValueError`` if the margin is set and not between 0 and 1."""
    if margin is not None and not 0 <= margin <= 1:
        raise ValueError(f"The margin must lie between 0 and 1, not {margin}")


def plan_bounds(
    offset_ranges: DataFrame,
    committed: DataFrame | None = None,
    margin: float | None = None,
    object_types: Sequence[str] = OBJECT_TYPES,
) -> Bounds:
    """Compute the remaining offset range to read in each partition.

    Reading starts at a single consumer's ``committed_offset`` or at the first message, whichever is
    later. A ``margin`` such as 0.95 rewinds the start to that fraction of the offset, to replay
    messages that an earlier export read but may not have written; 0 and ``None`` disable it.
    """
    validate_margin(margin)
    start = col("low")
    if committed is not None:
        offset_ranges = offset_ranges.join(
            committed.select(*PARTITION_KEY, "committed_offset"), PARTITION_KEY, "left"
        )
        start = greatest("low", "committed_offset")
    if margin:
        # Use decimal arithmetic because doubles lose precision on large offsets.
        start = floor(start.cast("decimal(19, 0)") * lit(Decimal(str(margin)))).cast(
            "bigint"
        )
    if "earliest" in offset_ranges.columns:
        start = greatest(start, "earliest")
    planned = offset_ranges.select(*PARTITION_KEY, start.alias("lo"), "hi").where(
        "lo < hi"
    )
    ranges = {object_type: {} for object_type in object_types}
    for topic, partition, lo, hi in sorted(planned.collect()):
        ranges[topic][partition] = (lo, hi)
    return Bounds(ranges)


def list_export_ids(offsets: DataFrame) -> list[str]:
    """Return the sorted ids of the exports that have committed offsets."""
    return sorted(
        row.export_id for row in offsets.select("export_id").distinct().collect()
    )


def count_messages(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count the messages in each range. ``ranges`` holds the rows of a few :class:`Bounds`."""
    message_count = expr(
        "count_if(log_offset >= lo AND log_offset < hi) AS message_count"
    )
    return (
        messages.join(broadcast(ranges), PARTITION_KEY)
        .groupBy(*ranges.columns)
        .agg(message_count)
    )


def compute_replay_progress(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return the replay progress and consumer lag per topic for each export in ``offsets``."""
    export_ids = lit(list_export_ids(offsets)).cast("array<string>")
    is_pending = coalesce(col("log_offset") >= col("committed_offset"), lit(True))
    resume_offset = greatest(F.min("log_offset"), F.max("committed_offset"))
    partitions = (
        messages.where(col("topic").isin(*OBJECT_TYPES))
        .withColumn("export_id", explode(export_ids))
        .join(offsets, ["export_id", *PARTITION_KEY], "left")
        .groupBy("export_id", *PARTITION_KEY)
        .agg(
            count_if(~is_pending).alias("done"),
            count_if(is_pending).alias("to_do"),
            (F.max("log_offset") + 1 - resume_offset).alias("span"),
            F.min(when(is_pending, col("logged_at"))).alias("oldest"),
        )
    )
    return partitions.groupBy("export_id", "topic").agg(
        F.sum("done").alias("messages_done"),
        F.sum("to_do").alias("messages_left"),
        expr("count_if(to_do > 0) AS partitions_left"),
        expr("sum(IF(to_do > 0, span, 0)) AS offsets_left"),
        F.min("oldest").alias("oldest_left"),
    )
