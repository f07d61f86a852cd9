"""Data quality checks that verify a dataset's checksums and timestamps before it is used."""

import hashlib
from collections.abc import Iterator
from datetime import datetime
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_set,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    sha1,
    sha2,
    struct,
)

from graphlake.functions.binary import git_object_hash
from graphlake.functions.dates import EPOCH
from graphlake.operators.joins import lookup_join, sample_for_skew
from graphlake.operators.ordering import with_position
from graphlake.sources.tables import Archive
from graphlake.storage.scratch import materialize, store

# Maximum number of entries collected into one value. Larger directories are hashed in chunks.
ENTRIES_PER_CHUNK = 20_000

# Names are cast to strings, which compare and concatenate bytewise regardless of encoding.
_ENCODED_ENTRY_EXPRS = (
    "concat(string(name), IF(type = 'dir', '/', '')) AS sort_name",
    "length(name) AS name_length",
    r"concat(conv(perms, 10, 8), ' ', string(name), '\0', string(unhex(target))) AS encoded",
    r"perms >= 0 AND target RLIKE r'\A[0-9a-f]{40}\z' AS is_sound",
)
_TREE_BODY_EXPR = "binary(concat_ws('', sort_array(entries).encoded))"


def validate_blobs(contents: DataFrame, blobs: DataFrame) -> DataFrame:
    """Classify each content's blob as ``missing``, ``wrong_length``, ``wrong_checksum`` or ``ok``.

    Blobs are hashed map-side, so only their digests are shuffled.
    """
    blob_digests = blobs.select(
        "sha1",
        octet_length("data").cast("bigint").alias("blob_length"),
        array(sha1("data"), sha2("data", 256), git_object_hash("blob", "data")).alias(
            "sums"
        ),
    )
    distinct_contents = contents.select(
        "sha1", "sha1_git", "sha256", "length"
    ).distinct()
    return lookup_join(
        distinct_contents, blob_digests, ["sha1"], "left", sample_for_skew(contents)
    ).selectExpr(
        "sha1_git",
        "blob_length",
        "CASE WHEN blob_length IS NULL THEN 'missing'"
        " WHEN blob_length <> length THEN 'wrong_length'"
        " WHEN sums <> array(sha1, sha256, sha1_git) THEN 'wrong_checksum'"
        " ELSE 'ok' END AS verdict",
    )


def verify_directory_ids(
    entries: DataFrame, entries_per_piece: int = ENTRIES_PER_CHUNK
) -> DataFrame:
    """Recompute each directory's git tree id from its entries and set ``intact`` if it matches."""
    row_counts = entries.groupBy("directory_id").count()
    large_dirs = store(row_counts.where(col("count") > entries_per_piece).drop("count"))
    encoded = entries.selectExpr("directory_id", *_ENCODED_ENTRY_EXPRS)
    if large_dirs.rows:
        small_dir_entries, large_dir_entries = (
            lookup_join(encoded, large_dirs.frame, ["directory_id"], how)
            for how in ("anti", "semi")
        )
        hashed = _hash_whole_directories(small_dir_entries).unionByName(
            _hash_directories_in_chunks(large_dir_entries, entries_per_piece)
        )
    else:
        hashed = _hash_whole_directories(encoded)
    return hashed.selectExpr(
        "directory_id",
        "entry_count",
        "IF(is_sound, digest, NULL) AS computed_id",
        "is_sound AND digest = directory_id AS intact",
    )


def find_timestamp_anomalies(archive: Archive, export_end: datetime) -> DataFrame:
    """Return one row per revision and timestamp anomaly, with the anomaly type in ``flaw``."""
    revisions = archive.revisions.select("id", "date", "committer_date").distinct()
    parent_dates = revisions.selectExpr(
        "id AS parent_id", "committer_date AS parent_date"
    )
    latest_parent_dates = (
        lookup_join(
            archive.revision_history.drop("parent_rank"), parent_dates, ["parent_id"]
        )
        .groupBy("id")
        .agg(F.max("parent_date").alias("parent_date"))
    )
    author_date = col("date")
    committer_date = col("committer_date")
    epoch = lit(EPOCH)
    anomaly_conditions = {
        "no_date": author_date.isNull() | committer_date.isNull(),
        "epoch": (author_date == epoch) | (committer_date == epoch),
        "before_1970": least(author_date, committer_date) < epoch,
        "future": greatest(author_date, committer_date) >= lit(export_end),
        "committed_before_authored": committer_date < author_date,
        "before_parent": committer_date < col("parent_date"),
    }
    return (
        revisions.join(latest_parent_dates, "id", "left")
        .unpivot(
            "id",
            [condition.alias(name) for name, condition in anomaly_conditions.items()],
            "flaw",
            "has",
        )
        .where("has")
        .drop("has")
    )


def _aggregate_tree_bodies(encoded: DataFrame, *keys: str) -> DataFrame:
    aggregated = encoded.groupBy(*keys).agg(
        collect_set(struct("sort_name", "name_length", "encoded")).alias("entries"),
        bool_and("is_sound").alias("is_sound"),
    )
    count_expr = "bigint(size(entries)) AS entry_count"
    return aggregated.selectExpr(
        *keys, count_expr, "is_sound", f"{_TREE_BODY_EXPR} AS body"
    )


def _hash_whole_directories(encoded: DataFrame) -> DataFrame:
    bodies = _aggregate_tree_bodies(encoded, "directory_id")
    return bodies.withColumn("digest", git_object_hash("tree", "body")).drop("body")


def _hash_directories_in_chunks(
    encoded: DataFrame, entries_per_piece: int
) -> DataFrame:
    """Sort and encode entries in parallel, then stream the chunks through SHA-1 sequentially."""
    ordered = with_position(
        encoded.distinct(), ["directory_id", "sort_name", "name_length"]
    )
    with_chunk_id = ordered.withColumn(
        "piece", floor(col("position") / entries_per_piece)
    )
    chunks = materialize(_aggregate_tree_bodies(with_chunk_id, "directory_id", "piece"))
    totals = chunks.groupBy("directory_id").agg(
        F.sum("entry_count").alias("entry_count"),
        bool_and("is_sound").alias("is_sound"),
        F.sum(octet_length("body")).alias("size"),
    )
    headers = totals.selectExpr(
        "directory_id", "-1L", r"binary(concat('tree ', size, '\0'))"
    )
    digests = (
        chunks.select("directory_id", "piece", "body")
        .union(headers)
        .repartition("directory_id")
        .sortWithinPartitions("directory_id", "piece")
        .mapInArrow(_digest_chunks, "directory_id string, digest string")
    )
    return totals.drop("size").join(digests, "directory_id")


def _digest_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for directory_id, directory_chunks in groupby(
        chunks, lambda chunk: chunk["directory_id"]
    ):
        digest = hashlib.sha1()
        for chunk in directory_chunks:
            digest.update(chunk["body"])
        yield pa.record_batch(
            {"directory_id": [directory_id], "digest": [digest.hexdigest()]}
        )
