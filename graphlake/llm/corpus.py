"""Corpus table readers, and the document and word helpers shared by the operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from graphlake.functions import ColumnOrName
from graphlake.operators.frames import repartition_small_input
from graphlake.operators.key_sets import KeySet
from graphlake.storage import files
from graphlake.storage.scratch import store

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONVERSATION_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# A word is a run of characters other than ASCII whitespace.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(
        files.join(data_dir, "documents.parquet")
    )


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``conversations`` table, which has one row per turn, from a data directory."""
    return spark.read.schema(CONVERSATION_SCHEMA).parquet(
        files.join(data_dir, "conversations.parquet")
    )


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_texts(documents: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Select ``doc_id``, sanitized ``text`` and extra columns, repartitioned for expensive work."""
    doc_id = col("doc_id").cast("bigint")
    return repartition_small_input(
        documents.select(doc_id, sanitized_text().alias("text"), *extra_columns)
    )


def split_words(text: ColumnOrName) -> Column:
    """Split text into an array of words, preserving their order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def deterministic_rand(*seed_columns: ColumnOrName) -> Column:
    """Return a hash-based pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*seed_columns), 11) / float(1 << 53)


def filter_bottom_k(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the ``k`` rows with the lowest values, including ties, without a shuffle."""
    (cutoff,) = df.select(column).orderBy(column).limit(k).agg(F.max(column)).first()
    return df.where(col(column) <= lit(cutoff))


def row_key() -> Column:
    """Return a string key that distinguishes documents even if their ids are null or duplicated.

    Only duplicate rows, with the same ``doc_id`` and ``text``, share a key.
    """
    return concat_ws(":", col("doc_id").cast("bigint"), xxhash64(sanitized_text()))


def apply_filter_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the rows that ``decisions`` rejects and deduplicate the rows that it accepts.

    ``decisions`` has one row per evaluated row, with its :func:`row_key` as ``key`` and a boolean
    ``stays``. All other rows pass through unchanged, nearly all of them without a shuffle.
    """
    rejected_or_duplicate_df = (
        decisions.groupBy("key", "stays").count().where("count > 1 OR NOT stays")
    )
    flagged_keys = store(
        rejected_or_duplicate_df.drop("count"), staying=count_if("stays")
    )
    keyed_df = documents.select(row_key().alias("key"), struct("*").alias("row"))
    filtered_df = KeySet(flagged_keys.frame.select("key")).remove(keyed_df, col("key"))
    if flagged_keys.metrics["staying"]:
        duplicates_df = KeySet(flagged_keys.frame.where("stays").select("key")).keep(
            keyed_df, col("key")
        )
        filtered_df = filtered_df.union(duplicates_df.dropDuplicates(["key"]))
    return filtered_df.select("row.*")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each job's shuffle files when it ends, not at a later garbage collection.

    Intended for steps that materialize their results. It keeps a chain of large shuffles from
    filling the executors' disks.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
