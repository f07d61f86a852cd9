"""Exact deduplication, with heavy hitters handled separately to avoid skew.

Texts are equal if they are identical after ASCII lower-casing; null is treated as empty.
Misra-Gries summaries find candidate frequent digests and an exact count verifies them. The row to
keep for each is broadcast, so their duplicates are resolved without a shuffle. Only the other
digests are shuffled, and none of their groups holds more than ``1 / (counters + 1)`` of the rows.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, expr, lower, struct

from graphlake.llm.corpus import apply_filter_decisions, row_key
from graphlake.llm.heavy_hitters import find_heavy_hitter_candidates
from graphlake.storage.scratch import materialize, store

# Also bounds the broadcast size, at about 100 bytes per counter. Does not affect results.
DEFAULT_NUM_COUNTERS = 10_000


def exact_duplicate_groups(
    documents: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Each group of equal texts keeps its largest id; a null id is kept only if the group has no
    other. Duplicate rows each count towards the group size and get the same ``kept`` value.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    digests, heavy_hitters = _compute_digests_and_heavy_hitters(documents, counters)
    heavy_rows = digests.join(broadcast(heavy_hitters), "digest")
    return heavy_rows.unionByName(
        _aggregate_light_groups(digests, heavy_hitters)
    ).select(
        "doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("key") == col("winner.key")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return the kept row of each :func:`exact_duplicate_groups` group, exactly once."""
    digests, heavy_hitters = _compute_digests_and_heavy_hitters(documents, counters)
    heavy_kept = digests.join(broadcast(heavy_hitters), "digest").where(
        "key = winner.key"
    )
    decisions = (
        _aggregate_light_groups(digests, heavy_hitters)
        .where("group_size > 1")
        .unionByName(heavy_kept)
    )
    remaining = apply_filter_decisions(
        documents, decisions.selectExpr("key", "key = winner.key AS stays")
    )

    keyed_rows = remaining.select(
        _text_digest().alias("own_digest"),
        row_key().alias("key"),
        struct("*").alias("row"),
    )
    is_duplicate = expr("own_digest = digest AND key <> winner.key")
    return keyed_rows.join(broadcast(heavy_hitters), is_duplicate, "anti").select(
        "row.*"
    )


def _text_digest() -> Column:
    @arrow_udf("binary")
    def sha256(texts: pa.Array) -> pa.Array:
        digests = (
            hashlib.sha256((text.as_py() or b"").lower()).digest() for text in texts
        )
        return pa.array(digests, pa.binary())

    return sha256(col("text").cast("binary"))


def _totals() -> dict[str, Column]:
    return {"winner": F.max(struct("doc_id", "key")), "group_size": count("*")}


def _compute_digests_and_heavy_hitters(
    documents: DataFrame, counters: int
) -> tuple[DataFrame, DataFrame]:
    """Return row digests, and the kept row and exact size of up to ``counters`` heavy groups."""
    digests = store(
        documents.select(
            "doc_id", row_key().alias("key"), _text_digest().alias("digest")
        )
    )
    candidates = find_heavy_hitter_candidates(digests.frame.select("digest"), counters)
    heavy_hitters = (
        digests.frame.join(broadcast(candidates), "digest", "semi")
        .groupBy("digest")
        .agg(*(agg_expr.alias(name) for name, agg_expr in _totals().items()))
        .where(col("group_size") > max(1, digests.rows // (counters + 1)))
    )
    return digests.frame, materialize(heavy_hitters)


def _aggregate_light_groups(digests: DataFrame, heavy_hitters: DataFrame) -> DataFrame:
    window = Window.partitionBy("digest")
    light_rows = digests.join(broadcast(heavy_hitters), "digest", "anti")
    return light_rows.withColumns(
        {name: agg_expr.over(window) for name, agg_expr in _totals().items()}
    )
