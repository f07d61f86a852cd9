"""Maintenance jobs for a published dataset: merging new objects and applying takedowns.

Both jobs write a new copy. An interrupted job resumes when rerun with the same output folder.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, expr, min_by, struct, xxhash64

from graphlake.functions.ids import owner_node
from graphlake.graph.links import build_edges
from graphlake.journal.rows import build_table_rows
from graphlake.journal.screening import validate_messages
from graphlake.journal.staging import StagedMessages, stage
from graphlake.model import (
    DATASET_TABLES,
    EXPORT_TABLES,
    EXPORT_TABLE_NAMES,
    Table,
    object_type_of,
    resolve_types,
)
from graphlake.operators.bloom import BloomFilter, should_use_bloom_filter
from graphlake.operators.frames import create_local_df, union_all
from graphlake.operators.key_sets import KeySet
from graphlake.plans.comparison import compare_releases
from graphlake.sinks.orc import count_rows, write_archive, write_quarantine, write_table
from graphlake.sources.tables import Archive
from graphlake.storage.output import OutputFolder
from graphlake.storage.scratch import materialize, store

_PUBLISHED_TYPES = resolve_types(map(object_type_of, EXPORT_TABLE_NAMES.values()))
_ARRIVAL_ORDER = ("partition_id", "log_offset", "item_index")
_MERGE_METRICS = {
    "rows_before": "in_dataset",
    "rows_matched": "in_dataset AND in_journal",
    "rows_added": "NOT in_dataset",
}


def merge_journal(
    archive: Archive,
    messages_df: DataFrame,
    masked_df: DataFrame | None,
    folder: OutputFolder,
) -> DataFrame:
    """Write the dataset merged with the journal's new rows and return per-table metrics.

    Rows are deduplicated by identity key. Dataset rows take precedence over journal rows; among
    journal rows, the one with the lowest partition and offset is kept.
    """
    spark = archive.spark
    tables = DATASET_TABLES.values()
    with stage(validate_messages(messages_df, masked_df, _PUBLISHED_TYPES)) as staged:
        folder.once("quarantine", lambda: write_quarantine(staged.rejects(), folder))
        table_metrics = folder.once_each(
            tables, lambda table: _merge_table(archive, staged, table, folder)
        )
    report_rows = [
        (table.name, *(metrics[name] for name in _MERGE_METRICS))
        for table, metrics in zip(tables, table_metrics, strict=True)
    ]
    schema = ", ".join(
        ["table_name string", *(f"{name} bigint" for name in _MERGE_METRICS)]
    )
    output_counts_df = _count_table_rows(
        Archive.from_orc(spark, folder.root), "rows_after"
    )
    return create_local_df(spark, report_rows, schema).join(
        output_counts_df, "table_name"
    )


def compare_journal(
    archive: Archive, messages_df: DataFrame, masked_df: DataFrame | None
) -> DataFrame:
    """Compare the dataset, as the old release, with the rows that the journal would export."""
    with stage(
        validate_messages(messages_df, masked_df, _PUBLISHED_TYPES),
        sections=_PUBLISHED_TYPES,
    ) as staged:
        journal_archive = Archive(
            archive.spark, lambda name: _get_journal_rows(staged, name)
        )
        return materialize(compare_releases(archive, journal_archive))


def apply_takedowns(
    archive: Archive, masked_df: DataFrame, folder: OutputFolder
) -> DataFrame:
    """Write the dataset without masked nodes' rows; return row and dangling edge counts per table."""
    masked_keys = KeySet(masked_df)
    filtered_archive = archive.map(
        lambda table, df: masked_keys.remove(df, owner_node(table))
    )
    output_archive = write_archive(filtered_archive, folder)
    dangling_counts_df = (
        masked_keys.flag(
            build_edges(output_archive).select("table_name", "dst"),
            col("dst"),
            "is_masked",
        )
        .groupBy("table_name")
        .agg(count_if("is_masked").alias("pointing"))
    )
    count_dfs = [
        _count_table_rows(archive, "before"),
        _count_table_rows(output_archive, "after"),
        dangling_counts_df,
    ]
    return (
        union_all(count_dfs)
        .groupBy("table_name")
        .agg(
            expr("sum(before) - sum(after) AS rows_removed"),
            expr("sum(after) AS rows_left"),
            expr("coalesce(sum(pointing), 0) AS links_to_masked"),
        )
    )


def _get_journal_rows(staged: StagedMessages, table_name: str) -> DataFrame:
    export_table = EXPORT_TABLES[EXPORT_TABLE_NAMES[table_name]]
    return build_table_rows(
        staged.objects(object_type_of(export_table.name)), export_table, _ARRIVAL_ORDER
    )


def _merge_table(
    archive: Archive, staged: StagedMessages, table: Table, folder: OutputFolder
) -> dict:
    """Merge one table and return the metrics observed during the write."""
    journal_df = _get_journal_rows(staged, table.name)
    candidates_df, unchanged_df = _split_merge_candidates(
        archive[table.name], journal_df, table
    )
    value_columns = [name for name in table.columns if name not in table.identity]
    # Dataset rows take precedence because their offset is null and nulls sort first.
    deduplicated_df = (
        union_all([candidates_df, journal_df.select(*table.columns, *_ARRIVAL_ORDER)])
        .groupBy(*table.identity)
        .agg(
            min_by(struct(*value_columns), struct(*_ARRIVAL_ORDER)).alias("winner"),
            expr("any(log_offset IS NULL) AS in_dataset"),
            expr("any(log_offset IS NOT NULL) AS in_journal"),
        )
        .select(*table.identity, "winner.*", "in_dataset", "in_journal")
    )
    merged_df = deduplicated_df.unionByName(
        unchanged_df.selectExpr("*", "true AS in_dataset", "false AS in_journal")
    )
    observation = Observation()
    metric_exprs = (
        expr(f"count_if({condition}) AS {name}")
        for name, condition in _MERGE_METRICS.items()
    )
    write_table(merged_df.observe(observation, *metric_exprs), table, folder)
    return observation.get


def _split_merge_candidates(
    dataset_df: DataFrame, journal_df: DataFrame, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Split dataset rows into merge candidates and unchanged rows.

    Candidates belong to objects that may have duplicates or journal rows. Nearly all rows are
    unchanged and can be copied in order without a shuffle. The split itself shuffles only hashes.
    """
    if not should_use_bloom_filter(dataset_df):
        return dataset_df, dataset_df.limit(0)
    owner_key = xxhash64(table.owner[1]).alias("owner")
    duplicates_df = (
        dataset_df.groupBy(owner_key, xxhash64(*table.identity))
        .count()
        .where("count > 1")
    )
    candidate_keys = store(
        duplicates_df.select("owner").union(journal_df.select(owner_key)).distinct()
    )
    return BloomFilter(candidate_keys.frame, candidate_keys.rows).split(
        dataset_df, owner_key
    )


def _count_table_rows(archive: Archive, count_column: str) -> DataFrame:
    counts_df = count_rows(
        archive.spark, {table: archive[table] for table in DATASET_TABLES}
    )
    return counts_df.withColumnRenamed("row_count", count_column)
