"""Membership tests against key sets that range from ten entries to a billion."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from graphlake.operators.bloom import BloomFilter, fits_bloom_filter
from graphlake.operators.frames import can_broadcast, materialize_if_large
from graphlake.operators.joins import lookup_join
from graphlake.storage.scratch import materialize

MAX_PUSHED_KEYS = 1000


class KeySet:
    """The distinct string or binary values of a single-column DataFrame.

    A small set becomes an IN predicate pushed down to the scan, where file-level Bloom filters skip
    most of the data. A larger set is broadcast. Beyond that, rows are prefiltered with a Bloom
    filter of the keys before a shuffle join, unless the set is too large even for a Bloom filter.
    """

    def __init__(self, values: DataFrame):
        self._keys = materialize_if_large(
            values.toDF("_key").where("_key IS NOT NULL").distinct()
        )
        self._is_listed = _build_in_predicate(self._keys)
        self._bloom = None
        is_large = self._is_listed is None and not can_broadcast(self._keys)
        if is_large and fits_bloom_filter(count := self._keys.count()):
            self._bloom = BloomFilter(self._keys.select(xxhash64("_key")), count)

    @contextmanager
    def shuffled_once(self) -> Iterator[None]:
        """Persist a large set to executor disk, partitioned and sorted, for joins in this block."""
        keys = self._keys
        if self._is_listed is not None or can_broadcast(keys):
            yield
            return
        self._keys = keys.repartition("_key").sortWithinPartitions("_key")
        try:
            # Populate the cache eagerly, or concurrent joins would each compute it.
            self._keys.persist(StorageLevel.DISK_ONLY).count()
            yield
        finally:
            self._keys.unpersist()
            self._keys = keys

    def keep(self, rows: DataFrame, key: Column, scan_once: bool = False) -> DataFrame:
        """Return the rows whose key is in the set.

        Joining to a large set scans the rows twice, first to detect hot keys. With ``scan_once``,
        the few rows that pass the Bloom filter are materialized and scanned instead.
        """
        keyed = rows.withColumn("_key", key)
        if self._is_listed is not None:
            return keyed.where(self._is_listed).drop("_key")
        if self._bloom is not None:
            candidates, _ = self._bloom.split(keyed, xxhash64("_key"))
            keyed = materialize(candidates) if scan_once else candidates
        return lookup_join(keyed, self._keys, ["_key"], "semi").select(*rows.columns)

    def remove(self, rows: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key is null or not in the set."""
        return (
            self.flag(rows, key, "_is_listed")
            .where("NOT _is_listed")
            .drop("_is_listed")
        )

    def flag(self, rows: DataFrame, key: Column, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether each row's key is in the set."""
        keyed = rows.withColumn("_key", key)
        key_flags = self._keys.withColumn(name, lit(True))
        if self._is_listed is not None:
            flagged = keyed.withColumn(name, self._is_listed)
        elif self._bloom is None:
            flagged = keyed.join(key_flags, "_key", "left")
        else:
            candidates, unmatched = self._bloom.split(keyed, xxhash64("_key"))
            flagged = lookup_join(candidates, key_flags, ["_key"], "left")
            flagged = flagged.unionByName(unmatched, allowMissingColumns=True)
        return flagged.select(*rows.columns, col(name).eqNullSafe(True).alias(name))


def _build_in_predicate(keys: DataFrame) -> Column | None:
    hex_keys = keys.select(F.hex("_key")).take(MAX_PUSHED_KEYS + 1)
    if len(hex_keys) > MAX_PUSHED_KEYS:
        return None
    ((_, data_type),) = keys.dtypes
    literals = ", ".join(
        f"CAST(X'{hex_key}' AS {data_type})" for (hex_key,) in hex_keys
    )
    return expr(f"_key IN ({literals})" if hex_keys else "false")
