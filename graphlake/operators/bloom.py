"""A Bloom filter that pre-filters selective joins so that only candidate rows are shuffled.

Spark injects runtime Bloom filters only for tables of a few megabytes. A subdataset can have
hundreds of millions of keys and still select only 1% of the archive.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr

from graphlake.operators.frames import estimate_size_bytes
from graphlake.storage.scratch import materialize

# Each key sets four bits in one 64-bit word. Four keys per word gives under 1% false positives.
KEYS_PER_WORD = 4
WORDS_PER_PAGE = 1024
# Caps the broadcast at 256 MiB. Extra keys add false positives but never false negatives.
MAX_PAGES = 32_768
# Below this size, shuffling the input is faster than building a filter.
MIN_FILTERED_BYTES = 128 << 20

_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12, 18)
)


def fits_bloom_filter(key_count: int) -> bool:
    """Return whether a filter with this many keys would still reject most non-matching keys."""
    return key_count <= 6 * KEYS_PER_WORD * WORDS_PER_PAGE * MAX_PAGES


def should_use_bloom_filter(rows: DataFrame) -> bool:
    """Return whether ``rows`` is large enough to justify building a Bloom filter."""
    return estimate_size_bytes(rows) >= MIN_FILTERED_BYTES


class BloomFilter:
    """A Bloom filter over 64-bit hashes, stored as a broadcast table of pages."""

    def __init__(self, hashes: DataFrame, count: int):
        """Build the filter from a single-column DataFrame of approximately ``count`` hashes."""
        page_count = min(
            MAX_PAGES, math.ceil((count + 1) / KEYS_PER_WORD / WORDS_PER_PAGE)
        )
        word_count = page_count * WORDS_PER_PAGE
        self._word = f"(shiftrightunsigned(_hash, 24) % {word_count})"
        zero_words_df = hashes.sparkSession.range(word_count).selectExpr(
            "id AS word", "0L AS bits"
        )
        self._pages = materialize(
            zero_words_df.union(
                hashes.toDF("_hash").selectExpr(self._word, _BIT_MASK_SQL)
            )
            .groupBy("word")
            .agg(bit_or("bits").alias("bits"))
            .groupBy(expr(f"word DIV {WORDS_PER_PAGE} AS _page"))
            .agg(expr("sort_array(collect_list(struct(word, bits))).bits AS _words"))
        )

    def split(self, rows: DataFrame, row_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` by hash into possible matches and definite non-matches."""
        page_matches = expr(f"_page = {self._word} DIV {WORDS_PER_PAGE}")
        might_contain = expr(
            f"(~_words[int({self._word} % {WORDS_PER_PAGE})] & ({_BIT_MASK_SQL})) = 0"
        )
        hashed_df = rows.withColumn("_hash", row_hash)
        pages_df = broadcast(self._pages)
        candidates_df, rejected_df = (
            hashed_df.join(pages_df, page_matches & might_contain, how)
            for how in ("semi", "anti")
        )
        return candidates_df.drop("_hash"), rejected_df.drop("_hash")
