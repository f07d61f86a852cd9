"""Skew-resistant joins for data in which one key holds a large share of the rows.

Adaptive query execution splits a skewed partition only when both sides come directly from a
shuffle, and it cannot detect keys with small input but huge output. These joins detect hot keys
first and salt only those. The result is always the same as that of a regular join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from graphlake.operators.bloom import (
    BloomFilter,
    fits_bloom_filter,
    should_use_bloom_filter,
)
from graphlake.operators.frames import can_broadcast
from graphlake.storage.scratch import materialize, store

ROWS_PER_TASK = 100_000
SAMPLE_FRACTION = 0.01
# Several salt buckets per shuffle partition even out the hash distribution.
SPLITS_PER_PARTITION = 4

_SALT_COLUMNS = ["_left_part", "_right_part"]


@dataclass(frozen=True)
class HotKeys:
    """Hot join keys, detected once from a :func:`sample_for_skew` sample and then cached."""

    sample: DataFrame
    on: Sequence[str]

    def join(self, rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Run a :func:`lookup_join` on rows with the same key distribution as the sample."""
        on = list(self.on)
        if can_broadcast(table):
            return rows.join(table, on, how)
        if can_broadcast(rows):
            # Spark can broadcast the left side only for an inner join.
            return rows.join(
                table if how == "inner" else prefilter_for_join(table, rows, on),
                on,
                how,
            )
        if self._grid is None:
            return rows.join(table, on, how)
        left, right = _add_salt(rows, table, on, self._grid)
        return left.join(right, on + _SALT_COLUMNS, how).drop(*_SALT_COLUMNS)

    def shuffle_join(
        self, rows: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join like :meth:`join`, but force a sort-merge join so neither side is broadcast."""
        on = list(self.on)
        if can_broadcast(rows) or self._grid is None:
            return rows.join(table.hint("merge"), on, how)
        left, right = _add_salt(rows, table, on, self._grid)
        return left.join(right.hint("merge"), on + _SALT_COLUMNS, how).drop(
            *_SALT_COLUMNS
        )

    @cached_property
    def _grid(self) -> DataFrame | None:
        key_counts = _count_by_key(self.sample, list(self.on), "n")
        estimates = {"lefts": col("n") / SAMPLE_FRACTION, "rights": lit(1)}
        return _plan_salt_grid(key_counts.withColumns(estimates))


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    ``how`` is inner, left, semi or anti. If the table is small, Spark broadcasts it. Otherwise a
    hot key's rows are salted across several tasks and its table rows are replicated to each. Hot
    keys are detected by sampling ``rows``. If ``rows`` is expensive to compute, pass as ``sample``
    the :func:`sample_for_skew` of a cheaper DataFrame with the same keys, such as its input.
    """
    if sample is None:
        sample = sample_for_skew(rows.select(*on))
    return HotKeys(sample, on).join(rows, table, how)


def shuffle_lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a :func:`lookup_join` against a table that is about as large as ``rows``.

    Both sides are shuffled; a broadcast would send the table through the driver for little gain.
    """
    return HotKeys(sample_for_skew(rows.select(*on)), on).shuffle_join(rows, table, how)


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Sample rows for hot key detection in :func:`lookup_join`. Never affects join results."""
    return rows.sample(SAMPLE_FRACTION, seed=0)


def prefilter_for_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter out nearly all ``rows`` that have no match in ``table``, without a shuffle.

    Use this before a join in which most rows are unmatched. An input too small to benefit is
    returned unchanged. The table should be cheap to read.
    """
    if can_broadcast(rows):
        return rows
    if can_broadcast(table):
        return rows.join(table.select(*on), list(on), "semi").select(*rows.columns)
    if not should_use_bloom_filter(rows) or not fits_bloom_filter(
        count := table.count()
    ):
        return rows
    key_hash = _key_hash(list(on))
    candidates, _ = BloomFilter(table.select(key_hash), count).split(rows, key_hash)
    return candidates


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames that may both have many rows per key.

    Hot keys are salted on both sides, forming a grid whose cells are joined by different tasks.
    Both sides are scanned twice, so they should be cheap to read.
    """
    return _salted_grid_join(
        left, right, list(on), _count_by_key(right, list(on), "rights")
    )


class EdgeTable:
    """A materialized edge table, joined on ``src`` to each successive frontier of a traversal."""

    def __init__(self, edges: DataFrame):
        self.rows = edges
        self.is_small = can_broadcast(edges)

    def leaving(self, frontier: DataFrame) -> DataFrame:
        """Join ``frontier`` to its outgoing edges on ``src``, like :func:`many_to_many_join`.

        Only the frontier's outgoing edges are shuffled, so a traversal shuffles each about once.
        """
        if self.is_small:
            return frontier.join(self.rows, "src")
        if can_broadcast(frontier):
            return frontier.join(self.near(frontier), "src")
        edges = prefilter_for_join(self.near(frontier), frontier, ["src"])
        return _salted_grid_join(frontier, edges, ["src"], self._degrees)

    def near(self, frontier: DataFrame) -> DataFrame:
        """Return a superset of the frontier's outgoing edges. A sorted table can prune others."""
        return self.rows

    @cached_property
    def _degrees(self) -> DataFrame:
        return materialize(_count_by_key(self.rows, ["src"], "rights"))


def _salted_grid_join(
    left: DataFrame, right: DataFrame, on: list[str], rights: DataFrame
) -> DataFrame:
    grid = _plan_salt_grid(_count_by_key(left, on, "lefts").join(rights, "_key_hash"))
    if grid is None:
        return left.join(right, on)
    # Fix the partition count, or AQE would coalesce the grid cells because their input is small.
    left, right = (
        side.repartition(_get_shuffle_partitions(side), *on, *_SALT_COLUMNS)
        for side in _add_salt(left, right, on, grid)
    )
    return left.join(right, on + _SALT_COLUMNS).drop(*_SALT_COLUMNS)


def _key_hash(on: list[str]) -> Column:
    """Hash join keys as strings, so that matching int and bigint keys are salted the same way."""
    return xxhash64(*(col(name).cast("string") for name in on))


def _count_by_key(rows: DataFrame, on: list[str], name: str) -> DataFrame:
    return rows.groupBy(_key_hash(on).alias("_key_hash")).agg(F.count("*").alias(name))


def _plan_salt_grid(key_counts: DataFrame) -> DataFrame | None:
    """Compute each hot key's salt bucket count per side from the ``lefts`` and ``rights`` counts.

    A key is hot if its output is too large for one task and also exceeds a fraction of an average
    partition. Only a few such keys can exist per partition, which bounds the grid's broadcast size.
    """
    output_rows = col("lefts").cast("double") * col("rights")
    large_keys = store(
        key_counts.where(output_rows > ROWS_PER_TASK), output=F.sum(output_rows)
    )
    if not large_keys.rows:
        large_keys.drop()
        return None
    max_cells = SPLITS_PER_PARTITION * _get_shuffle_partitions(key_counts)
    cells = least(ceil(output_rows / ROWS_PER_TASK), lit(max_cells))
    left_buckets = least(cells, ceil(sqrt(cells * col("lefts") / col("rights"))))
    return large_keys.frame.where(
        output_rows >= large_keys.metrics["output"] / max_cells
    ).select(
        "_key_hash",
        left_buckets.cast("int").alias("_left_parts"),
        ceil(cells / left_buckets).cast("int").alias("_right_parts"),
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _add_salt(
    left: DataFrame, right: DataFrame, on: list[str], grid: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign each row one salt bucket on its side and replicate it to all of the other side's."""
    broadcast_grid = broadcast(grid)

    def salt_side(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        # The input partition ID distinguishes duplicate rows. Unlike a random salt, it stays the
        # same when a task is retried.
        salt = xxhash64(spark_partition_id(), *rows.columns)
        num_buckets = col(f"_{side}_parts")
        num_replicas = col(f"_{other_side}_parts")
        bucket = when(num_buckets > 1, pmod(salt, num_buckets).cast("int")).otherwise(0)
        other_bucket = explode(sequence(lit(0), coalesce(num_replicas - 1, lit(0))))
        return (
            rows.join(broadcast_grid, _key_hash(on) == col("_key_hash"), "left")
            .withColumn(f"_{side}_part", bucket)
            .select(
                *rows.columns,
                f"_{side}_part",
                other_bucket.alias(f"_{other_side}_part"),
            )
        )

    return salt_side(left, "left", "right"), salt_side(right, "right", "left")
