"""Utilities for creating, combining and sizing DataFrames."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, inline, lit, min_by
from pyspark.sql.types import ArrayType, StructType

from graphlake.functions import ColumnOrName
from graphlake.storage.scratch import materialize

# Spark does not create file splits smaller than this.
SMALLEST_SPLIT_BYTES = 4 << 20
# Below this input size, task startup overhead outweighs even expensive processing.
MIN_TASK_BYTES = 512 << 10


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of numbers and strings that can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct.names, row, strict=True)) for row in rows])
    parsed = from_json(lit(rows_json), ArrayType(struct))
    return spark.range(1, numPartitions=1).select(inline(parsed))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: ColumnOrName
) -> DataFrame:
    """Deduplicate by key, keeping the row with the minimum ``order``.

    Uses an aggregate instead of a window, so each task emits one row per key regardless of skew.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    first_rows = rows.groupBy(*keys).agg(
        min_by(F.struct(*value_columns), order).alias("_first")
    )
    return first_rows.select(*keys, "_first.*")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, based on its input files. Does not run a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_input_bytes(df: DataFrame) -> int:
    """Return the total unpruned size of the distinct tables ``df`` scans. Does not run a job."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    plan = df._jdf.queryExecution().optimizedPlan()
    plans = [plan, *to_list(plan.subqueriesAll())]
    leaves = (leaf for subplan in plans for leaf in to_list(subplan.collectLeaves()))
    tables = {
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    }
    return sum(table.sizeInBytes() for table in tables)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= conf.autoBroadcastJoinThreshold()


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if it looks too large to broadcast, as a filter may have left few rows."""
    return df if can_broadcast(df) else materialize(df)


def repartition_small_input(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input before expensive work if it is too small for Spark to split."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(df)
    if not MIN_TASK_BYTES < size < cores * SMALLEST_SPLIT_BYTES:
        return df
    return df.repartition(min(cores, size // MIN_TASK_BYTES + 1), *keys)


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce partitions so that small input files do not each produce a small output file."""
    return df.coalesce(estimate_size_bytes(df) // SMALLEST_SPLIT_BYTES + 1)
