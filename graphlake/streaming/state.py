"""Persistent state tables that a stream updates incrementally per micro-batch."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from graphlake.operators.joins import prefilter_for_join
from graphlake.storage import files
from graphlake.storage.output import OutputFolder
from graphlake.storage.scratch import store

# Batch id used for a table's initial load, before its stream starts.
INITIAL_LOAD_BATCH_ID = -1
MAX_PARTS = 64
# Bucket count for tables that serve key lookups. A table's bucket count is fixed at creation.
LOOKUP_BUCKETS = 16

# Maps each bucket to its ordered parts, and each part to its row count in that bucket.
PartsByBucket = dict[str, dict[str, int]]


class KeyedTable:
    """A merge-on-read table with one row per key, into which each batch is upserted.

    ``merges`` maps each non-key column to the aggregate (min, max or sum) that combines its values.
    Keys are hashed into ``buckets``, and a lookup scans only the buckets that contain its keys.

    Rewriting a large table for every small batch would be too expensive, so a batch only appends a
    delta part to its buckets, and parts are merged at read time. A bucket's deltas are compacted
    together when there are too many, and into the base part only once they have at least as many
    rows as it does. Each batch is committed by writing a small manifest that lists the parts as of
    that batch. Parts not referenced by the last two manifests are obsolete; they are left for a
    retention policy to delete, since a reader may still be using them.
    """

    def __init__(
        self,
        folder: OutputFolder,
        name: str,
        keys: Sequence[str],
        merges: Mapping[str, Callable[[str], Column]] | None = None,
        buckets: int = 1,
    ):
        self._folder = folder
        self._name = name
        self._keys = list(keys)
        self._merges = merges or {}
        self._buckets = (self._latest() or {"buckets": buckets})["buckets"]

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._version(batch_id) is not None

    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""
        version = self._latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been merged into {self._name} yet")
        rows = self._scan(version["parts"], version["schema"])
        is_compacted = all(len(parts) == 1 for parts in version["parts"].values())
        return rows if is_compacted else self._combine(rows)

    def lookup(self, keys: DataFrame, batch_id: int) -> DataFrame | None:
        """Look up materialized ``keys`` as of the previous batch, or return ``None`` if none exists."""
        previous_version = self._before(batch_id)
        if previous_version is None:
            return None
        key_buckets = {
            str(bucket)
            for (bucket,) in keys.select(self._bucket()).distinct().collect()
        }
        parts = {
            bucket: bucket_parts
            for bucket, bucket_parts in previous_version["parts"].items()
            if bucket in key_buckets
        }
        candidates = prefilter_for_join(
            self._scan(parts, previous_version["schema"]), keys, self._keys
        )
        return self._combine(
            candidates.join(keys.select(*self._keys), self._keys, "semi")
        )

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows`` by key. Does nothing if the batch has already been committed."""
        if self.has(batch_id):
            return
        changes = self._combine(rows)
        schema = changes.schema.jsonValue()
        parts = (self._before(batch_id) or {"parts": {}})["parts"]
        added = self._write(changes, f"changes_{batch_id}")
        parts = _apply_part_changes(parts, {}, added)
        if to_compact := {
            bucket: selected
            for bucket, bucket_parts in parts.items()
            if (selected := _select_parts_to_compact(bucket_parts))
        }:
            compacted = self._write(
                self._combine(self._scan(to_compact, schema)), f"folded_{batch_id}"
            )
            parts = _apply_part_changes(parts, to_compact, compacted)
        version = {"batch": batch_id, "buckets": self._buckets, "schema": schema}
        self._commit(version | {"parts": parts, "added": added})

    def replace(self, rows: DataFrame, reason: str) -> None:
        """Overwrite the latest version with ``rows``. Idempotent for a given ``reason``."""
        version = self._latest()
        part = f"replaced_{reason}"
        if version.get("replaced") != part:
            self._commit(version | {"parts": self._write(rows, part), "replaced": part})

    def add_unseen(self, keys: DataFrame, batch_id: int) -> DataFrame:
        """Insert and return the keys not seen in any earlier batch. For key-only tables."""
        if not self.has(batch_id):
            batch_keys = store(keys.select(*self._keys).distinct())
            existing_keys = self.lookup(batch_keys.frame, batch_id)
            new_keys = (
                batch_keys.frame
                if existing_keys is None
                else batch_keys.frame.join(existing_keys, self._keys, "anti")
            )
            self.merge(new_keys, batch_id)
            batch_keys.drop()
        version = self._version(batch_id)
        return self._scan(version["added"], version["schema"])

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self._keys), lit(self._buckets))

    def _combine(self, rows: DataFrame) -> DataFrame:
        if not self._merges:
            return rows.distinct()
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in self._merges.items()
        )
        return rows.groupBy(*self._keys).agg(*agg_exprs)

    def _write(self, rows: DataFrame, part: str) -> PartsByBucket:
        observation = Observation()
        count_exprs = (
            expr(f"count_if(bucket = {n}) AS `{n}`") for n in range(self._buckets)
        )
        bucketed = rows.withColumn("bucket", self._bucket()).observe(
            observation, *count_exprs
        )
        self._folder.save(
            bucketed.write.format("parquet").partitionBy("bucket"), self._name, part
        )
        return {
            bucket: {part: size} for bucket, size in observation.get.items() if size
        }

    def _scan(self, parts: Mapping[str, Iterable[str]], schema: dict) -> DataFrame:
        paths = (
            self._folder.path(self._name, part, f"bucket={bucket}")
            for bucket, bucket_parts in parts.items()
            for part in bucket_parts
        )
        return self._folder.spark.read.schema(StructType.fromJson(schema)).parquet(
            *paths
        )

    def _latest(self) -> dict | None:
        names = files.list_child_names(
            self._folder.spark, self._folder.path(self._name, "versions")
        )
        batch_ids_desc = sorted(
            (int(name.removesuffix(".json")) for name in names), reverse=True
        )
        return next(filter(None, map(self._version, batch_ids_desc)), None)

    def _before(self, batch_id: int) -> dict | None:
        version = self._version(batch_id - 1)
        if version is None and batch_id > 0:
            raise FileNotFoundError(
                f"{self._name} has lost its state after batch {batch_id - 1}"
            )
        return version

    def _commit(self, version: dict) -> None:
        files.write_json(
            self._folder.spark, self._version_path(version["batch"]), version
        )

    def _version(self, batch_id: int) -> dict | None:
        return files.read_json(self._folder.spark, self._version_path(batch_id))

    def _version_path(self, batch_id: int) -> str:
        return self._folder.path(self._name, "versions", f"{batch_id}.json")


def _select_parts_to_compact(parts: dict[str, int]) -> list[str]:
    (_, base_size), *deltas = parts.items()
    if sum(size for _, size in deltas) >= base_size:
        return list(parts)
    return [name for name, _ in deltas] if len(parts) > MAX_PARTS else []


def _apply_part_changes(
    parts: PartsByBucket, removed: Mapping[str, list[str]], added: PartsByBucket
) -> PartsByBucket:
    remaining = {
        bucket: {
            name: size
            for name, size in bucket_parts.items()
            if name not in removed.get(bucket, ())
        }
        for bucket, bucket_parts in parts.items()
    }
    return remaining | {
        bucket: remaining.get(bucket, {}) | bucket_parts
        for bucket, bucket_parts in added.items()
    }
