"""Near-duplicate detection using SimHash fingerprints and pigeonring filtering.

Text is read once and never shuffled. Fingerprints are deduplicated before the similarity search,
so a large group of exact duplicates costs no more than a single document.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lower, lpad
from xxhash import xxh64_intdigest

from graphlake.llm.corpus import apply_filter_decisions, row_key, select_texts
from graphlake.llm.pigeonring import find_hamming_links
from graphlake.llm.union_find import find_roots, with_roots
from graphlake.operators.joins import lookup_join
from graphlake.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed SimHash of UTF-8 text: the bits set in over half of its shingle hashes.

    Only ASCII letters are lowercased. Text shorter than a shingle is treated as a single shingle,
    and text with no words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_size + 1
    shingles = zip(
        *(islice(words, start, None) for start in range(shingle_size)), strict=False
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        hash_batch = np.fromiter(
            hashes, np.uint64, min(_SHINGLE_BATCH_SIZE, n_shingles - start)
        )
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents transitively by fingerprint Hamming distance of at most ``max_distance``.

    Returns one row per input row, including duplicates, with ``doc_id``, ``fingerprint`` (16 hex
    digits), ``component_id`` (the group's minimum id, null only if all its ids are null) and
    ``component_size`` (its row count). Null, empty and blank texts all have fingerprint zero and
    form one group. Text is never truncated, other columns are ignored, and empty input returns an
    empty result.
    """
    return _assign_duplicate_groups(documents, shingle_words, max_distance).select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each of the :func:`near_duplicate_groups`."""
    duplicates_df = _assign_duplicate_groups(
        documents, shingle_words, max_distance
    ).where("component_size > 1")
    decisions_df = duplicates_df.selectExpr("key", "key = first.key AS stays")
    return apply_filter_decisions(documents, decisions_df)


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's fingerprint with its group's size and canonical row (``first``)."""

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            fingerprints = pa.array(
                [compute_simhash(t.as_py(), shingle_words) for t in texts], pa.int64()
            )
            yield batch.select(["doc_id", "key"]).append_column(
                "fingerprint", fingerprints
            )

    texts_df = select_texts(documents, row_key().alias("key"))
    fingerprints_df = materialize(
        texts_df.mapInArrow(
            add_fingerprints, "doc_id bigint, key string, fingerprint bigint"
        )
    )
    distinct_fingerprints_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            expr("min(struct(doc_id IS NULL AS unnamed, doc_id, key)) AS first"),
            count("*").alias("copies"),
        )
    )
    roots_df = find_roots(find_hamming_links(distinct_fingerprints_df, max_distance))
    groups_df = materialize(
        with_roots(distinct_fingerprints_df, roots_df, "fingerprint", "root")
        .groupBy("root")
        .agg(F.min("first").alias("first"), F.sum("copies").alias("component_size"))
    )
    assignments_df = materialize(
        with_roots(fingerprints_df, roots_df, "fingerprint", "root")
    )
    return lookup_join(assignments_df, groups_df, ["root"])
