"""Commit analytics: author activity, commit times and commit messages."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    first,
    lit,
    weekday,
)

from graphlake.functions.dates import EPOCH, local_date, local_hour, utc_date
from graphlake.functions.text import first_word
from graphlake.operators.clustering import refine_clusters
from graphlake.operators.ordering import top_n
from graphlake.sources.tables import Archive

# The published dataset only contains objects archived before this cutoff; later dates are invalid.
DATASET_END = datetime(2025, 1, 1, tzinfo=UTC)

HOURS_PER_DAY = 24
_SATURDAY = 5


def activity_by_year(archive: Archive) -> DataFrame:
    """Compute yearly commit, author and merge counts and weekend share, in author local time."""
    revisions = archive.revisions.where("date IS NOT NULL").select(
        "id", "author", local_date("date", "date_offset").alias("day")
    )
    parent_counts = archive.revision_history.groupBy("id").agg(
        count_distinct("parent_rank").alias("n")
    )
    num_parents = coalesce("n", lit(0))
    return (
        revisions.distinct()
        .join(parent_counts, "id", "left")
        .groupBy(F.year("day").alias("year"))
        .agg(
            F.count("*").alias("revision_count"),
            count_distinct("author").alias("author_count"),
            count_if(num_parents >= 2).alias("merge_count"),
            avg(num_parents).alias("mean_parents"),
            avg((weekday("day") >= _SATURDAY).cast("int")).alias("weekend_share"),
        )
    )


def top_first_words(revisions: DataFrame, count: int = 20) -> DataFrame:
    """Return the most frequent first words of commit messages, a proxy for the type of change."""
    word_counts = (
        revisions.select("id", "author", first_word("message").alias("word"))
        .distinct()
        .groupBy("word")
        .agg(
            F.count("*").alias("revision_count"),
            count_distinct("author").alias("author_count"),
        )
    )
    return top_n(
        word_counts.where("word <> ''"), [desc("revision_count"), "word"], count
    )


def filter_valid_revisions(
    revisions: DataFrame, end: datetime = DATASET_END
) -> DataFrame:
    """Keep revisions with a non-null author and a date strictly between the epoch and ``end``."""
    with_author = revisions.where("author IS NOT NULL")
    return with_author.where((col("date") > lit(EPOCH)) & (col("date") < lit(end)))


def cohort_retention(revisions: DataFrame, end: datetime = DATASET_END) -> DataFrame:
    """Compute yearly author retention, with cohorts defined by the year of first commit."""
    year = F.year(utc_date("date")).alias("active_year")
    commits = (
        filter_valid_revisions(revisions, end).select("id", "author", year).distinct()
    )
    # Partitions of both windows have at most one row per calendar year.
    author_years = (
        commits.groupBy("author", "active_year")
        .count()
        .withColumn(
            "cohort_year", F.min("active_year").over(Window.partitionBy("author"))
        )
    )
    cohorts = author_years.groupBy("cohort_year", "active_year").agg(
        F.count("*").alias("author_count"), F.sum("count").alias("revision_count")
    )
    cohort_size = first("author_count").over(
        Window.partitionBy("cohort_year").orderBy("active_year")
    )
    return cohorts.withColumn("retention", col("author_count") / cohort_size)


def cluster_authors_by_commit_hour(
    revisions: DataFrame, num_clusters: int = 4, min_revisions: int = 5
) -> DataFrame:
    """Cluster authors by the share of their commits in each local hour of the day.

    k-means is initialized by binning authors on their peak hour, so the result needs no random
    seed and is never worse than that baseline.
    """
    commits = (
        revisions.where("author IS NOT NULL AND date_offset IS NOT NULL")
        .where(col("date") > lit(EPOCH))
        .select("id", "author", local_hour("date", "date_offset").alias("hour"))
        .distinct()
    )
    hourly_counts_sql = ", ".join(
        f"count_if(hour = {hour})" for hour in range(HOURS_PER_DAY)
    )
    authors = (
        commits.groupBy("author")
        .agg(
            F.count("*").alias("revision_count"),
            expr(f"array({hourly_counts_sql}) AS counts"),
        )
        .where(col("revision_count") >= min_revisions)
        .selectExpr(
            "author",
            "revision_count",
            "int(array_position(counts, array_max(counts)) - 1) AS peak_hour",
            "transform(counts, n -> n / revision_count) AS point",
        )
    )
    initial_cluster = (col("peak_hour") * num_clusters / HOURS_PER_DAY).cast("int")
    return refine_clusters(authors.withColumn("cluster", initial_cluster)).drop("point")
