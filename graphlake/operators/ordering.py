"""Ranking and running aggregates that never sort an entire group or table in a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from graphlake.functions import ColumnOrName
from graphlake.operators.frames import create_local_df, union_all
from graphlake.storage.scratch import materialize

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
AggregateSpec = tuple[Callable[[str], Column], Column]

# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def row_index_in_partition() -> Column:
    """Return each row's index within its partition. Materialize the result before relying on it."""
    return monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)


def with_position(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``position``, a consecutive zero-based row number in the given order.

    Range partitions are numbered in parallel and then offset by the row counts of the preceding
    partitions. Only those counts, one per partition, are collected to the driver.
    """
    numbered = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({"_slice": spark_partition_id(), "_row": row_index_in_partition()})
    )
    partition_sizes = dict(sorted(numbered.groupBy("_slice").count().collect()))
    offsets = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=0), strict=False
    )
    offsets_df = create_local_df(df.sparkSession, offsets, "_slice int, _start bigint")
    return numbered.join(broadcast(offsets_df), "_slice").select(
        *df.columns, (col("_start") + col("_row")).alias("position")
    )


def with_surrogate_key(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` with a surrogate key ``number`` that sorts like the unique ``key``.

    The numbers may have gaps. Iterating on them shuffles far less data and breaks ties identically.
    """
    ordered = df.repartitionByRange(key).sortWithinPartitions(key)
    return materialize(ordered.withColumn("number", monotonically_increasing_id()))


def top_n(df: DataFrame, order: Sequence[ColumnOrName], count: int) -> DataFrame:
    """Return the first ``count`` rows in order, with a one-based ``position`` as first column."""
    position = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(count).select(position.alias("position"), "*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a one-based ``rank``.

    Each input partition is reduced to its top rows first, so no task receives a whole large group.
    """

    def take_top(candidates: DataFrame, *group_keys: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
        return candidates.withColumn("rank", rank).where(col("rank") <= count)

    top_per_partition = take_top(
        df.withColumn("_part", spark_partition_id()), *keys, "_part"
    )
    return take_top(top_per_partition.drop("_part"), *keys)


@dataclass(frozen=True)
class OrderedGroups:
    """Ordered groups of rows, range-partitioned so that one group can span many tasks."""

    _sliced: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Range-partition ``df``. The ``order`` columns must be unique within each group."""
        partitioned = df.repartitionByRange(*keys, *order)
        return cls(
            materialize(partitioned.withColumn("_slice", spark_partition_id())),
            keys,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows, including any columns added so far."""
        return self._sliced.drop("_slice")

    def with_previous(self, *columns: str) -> Self:
        """Add ``previous``, a struct of the prior row's order columns and ``columns``, or null."""
        return self.with_earlier(previous=(F.max, struct(*self._order, *columns)))

    def with_earlier(self, **aggregates: AggregateSpec) -> Self:
        """Add a column per ``name=(aggregate, value)``, computed over the group's earlier rows."""
        return self._with_totals(aggregates, last_row=-1)

    def with_running(self, **aggregates: AggregateSpec) -> Self:
        """Add running aggregates like :meth:`with_earlier`, but including the current row."""
        return self._with_totals(aggregates, last_row=Window.currentRow)

    def _with_totals(self, aggregates: dict[str, AggregateSpec], last_row: int) -> Self:
        """Aggregate within each partition, prepending a carry-over row for earlier partitions."""

        def aggregate_up_to(end: int, window: WindowSpec) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, end)
            return {
                name: agg_fn(name).over(frame)
                for name, (agg_fn, _) in aggregates.items()
            }

        values = self._sliced.withColumns(
            {name: value for name, (_, value) in aggregates.items()}
        )
        group_window = Window.partitionBy(*self._keys).orderBy("_slice")
        carry_over = (
            values.groupBy(*self._keys, "_slice")
            .agg(
                *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items())
            )
            .withColumns(
                {
                    **aggregate_up_to(-1, group_window),
                    "_inherited": row_number().over(group_window) > 1,
                }
            )
            .where("_inherited")
        )
        partition_window = Window.partitionBy(*self._keys, "_slice").orderBy(
            asc_nulls_last("_inherited"), *self._order
        )
        aggregated = union_all([values, carry_over]).withColumns(
            aggregate_up_to(last_row, partition_window)
        )
        return replace(
            self, _sliced=aggregated.where("_inherited IS NULL").drop("_inherited")
        )
