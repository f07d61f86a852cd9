"""Analytics query entry points over a directory of Parquet tables. Binary output is hex-encoded."""

from pyspark.sql import DataFrame, SparkSession

from graphlake.functions.binary import to_display_types
from graphlake.graph.trees import list_head_files
from graphlake.sources.tables import Archive, read_table
from graphlake.studies import (
    commits,
    ecosystems,
    estimates,
    files,
    forecast,
    integrity,
    languages,
    popularity,
    visits,
)


def top_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 directory entry names with the most distinct targets."""
    return files.get_top_names(read_table(spark, data_dir, "directory_entries"))


def file_extension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct file counts and size statistics per file extension."""
    return files.compute_extension_size_stats(Archive.from_parquet(spark, data_dir))


def most_copied_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 files that appear in the most directories."""
    return to_display_types(
        files.get_most_copied_files(Archive.from_parquet(spark, data_dir))
    )


def blob_checksum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's stored blob against its recorded length and checksums."""
    contents = read_table(spark, data_dir, "file_contents")
    return integrity.validate_blobs(contents, read_table(spark, data_dir, "blob_store"))


def directory_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that the hash of each directory's entries matches its ID."""
    return integrity.verify_directory_ids(
        read_table(spark, data_dir, "directory_entries")
    )


def revision_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revisions with anomalous timestamps and the reason each was flagged."""
    return integrity.find_timestamp_anomalies(
        Archive.from_parquet(spark, data_dir), commits.DATASET_END
    )


def origin_snapshot_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validity periods of each origin's snapshots."""
    return visits.compute_snapshot_periods(
        read_table(spark, data_dir, "visit_statuses")
    )


def branch_changes_between_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return branches created, moved or deleted between an origin's consecutive full visits."""
    return to_display_types(
        visits.detect_branch_changes(Archive.from_parquet(spark, data_dir))
    )


def visit_outcomes_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crawl coverage and reliability metrics by host and year."""
    return visits.aggregate_outcomes_by_host(
        read_table(spark, data_dir, "visit_statuses")
    )


def visit_change_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the origin change probability for each visit since 2023, trained on earlier visits."""
    return forecast.forecast_visit_changes(
        read_table(spark, data_dir, "visit_statuses")
    )


def popular_origin_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the popular archived origins for each language."""
    rankings = read_table(spark, data_dir, "origin_rankings")
    return popularity.select_popular_by_language(
        rankings, read_table(spark, data_dir, "visit_statuses")
    )


def origin_language_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the primary language from file paths for origins the forge has not labeled."""
    paths = list_head_files(Archive.from_parquet(spark, data_dir))
    return languages.predict_languages(
        paths, read_table(spark, data_dir, "origin_rankings")
    )


def origin_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of origins based on shared contributors."""
    return ecosystems.detect_origin_communities(Archive.from_parquet(spark, data_dir))


def commit_activity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate commits, authors, merges and weekend activity by year."""
    return commits.activity_by_year(Archive.from_parquet(spark, data_dir))


def commit_message_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent first words of commit messages."""
    return commits.top_first_words(read_table(spark, data_dir, "revisions"))


def author_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly author retention, with cohorts defined by year of first commit."""
    return commits.cohort_retention(read_table(spark, data_dir, "revisions"))


def author_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group authors into at most four clusters by local commit hour."""
    return to_display_types(
        commits.cluster_authors_by_commit_hour(read_table(spark, data_dir, "revisions"))
    )


def approx_top_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 100 directory entry names with the most distinct targets."""
    return estimates.estimate_top_names(
        read_table(spark, data_dir, "directory_entries")
    )


def approx_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate node and label counts, for sizing the jobs downstream of an export."""
    return estimates.estimate_graph_size(Archive.from_parquet(spark, data_dir))


def approx_content_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate file size quantiles, for planning an export that includes file data."""
    return estimates.estimate_length_quantiles(
        read_table(spark, data_dir, "file_contents")
    )


def approx_active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, trailing-year and cumulative distinct author counts."""
    return estimates.estimate_active_authors(read_table(spark, data_dir, "revisions"))


def approx_most_linked_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which nodes are the target of more than 0.1% of all edges."""
    return estimates.estimate_most_linked_nodes(Archive.from_parquet(spark, data_dir))
