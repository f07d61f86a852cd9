"""Statistics on the names, sizes and duplication of archived files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    desc,
    expr,
    try_sum,
    when,
)

from graphlake.functions import MAX_BIGINT
from graphlake.functions.binary import to_hex, to_text
from graphlake.functions.text import file_extension
from graphlake.operators.joins import lookup_join, sample_for_skew
from graphlake.operators.key_sets import KeySet
from graphlake.operators.ordering import top_n
from graphlake.sources.tables import Archive
from graphlake.storage.scratch import materialize


def get_top_names(entries: DataFrame, count: int = 10) -> DataFrame:
    """Return the top entry names by number of distinct targets."""
    target_counts = entries.groupBy("name").agg(
        count_distinct("target").alias("target_count")
    )
    return top_n(target_counts, [desc("target_count"), "name"], count).select(
        "position",
        to_hex("name").alias("name_hex"),
        to_text("name").alias("name"),
        "target_count",
    )


def compute_extension_size_stats(archive: Archive) -> DataFrame:
    """Count distinct files per extension, with size statistics for those of known length."""
    entries = _get_file_entries(archive)
    files = entries.select(
        file_extension("name").alias("extension"), "sha1_git"
    ).distinct()
    skew_sample = sample_for_skew(entries)
    files_with_length = lookup_join(
        files,
        _get_content_lengths(archive).distinct(),
        ["sha1_git"],
        "left",
        skew_sample,
    )
    overflow_fallback = when(F.count("length") > 0, MAX_BIGINT)
    return files_with_length.groupBy("extension").agg(
        F.count("*").alias("file_count"),
        F.count("length").alias("sized_count"),
        coalesce(try_sum("length"), overflow_fallback).alias("total_bytes"),
        avg("length").alias("mean_bytes"),
        F.max("length").alias("max_bytes"),
    )


def get_most_copied_files(archive: Archive, count: int = 1000) -> DataFrame:
    """Return the top files by directory count, each with its most common name and its length.

    A file's entry count is a cheap upper bound on its directory count. Distinct directories are
    therefore counted only for files with enough entries, and names only for the final top N.
    """
    entries = _get_file_entries(archive)
    file_id = col("sha1_git")
    directory_count = count_distinct("directory_id").alias("directory_count")

    def count_directories(files: DataFrame) -> DataFrame:
        return (
            KeySet(files.select(file_id))
            .keep(entries, file_id)
            .groupBy(file_id)
            .agg(directory_count)
        )

    entry_counts = materialize(entries.groupBy(file_id).count())
    initial_candidates = count_directories(
        entry_counts.orderBy(desc("count"), file_id).limit(count)
    )
    threshold = initial_candidates.agg(F.min("directory_count")).first()[0] or 0
    candidates = count_directories(entry_counts.where(col("count") >= threshold))
    top_files = materialize(
        top_n(candidates, [desc("directory_count"), file_id], count)
    )
    name_stats = (
        lookup_join(entries, top_files.select("sha1_git"), ["sha1_git"], "semi")
        .groupBy("sha1_git", "name")
        .agg(directory_count)
        .groupBy("sha1_git")
        .agg(
            F.count("*").alias("name_count"),
            expr("min(struct(-directory_count, name)).name AS usual_name"),
        )
    )
    lengths = lookup_join(
        _get_content_lengths(archive),
        top_files.select("sha1_git"),
        ["sha1_git"],
        "semi",
    )
    return (
        top_files.join(name_stats, "sha1_git")
        .join(lengths.distinct(), "sha1_git", "left")
        .select(*top_files.columns, "name_count", "usual_name", "length")
    )


def _get_file_entries(archive: Archive) -> DataFrame:
    files = archive.directory_entries.where("type = 'file'")
    return files.selectExpr("directory_id", "name", "target AS sha1_git")


def _get_content_lengths(archive: Archive) -> DataFrame:
    return archive.file_contents.select("sha1_git", "length")
