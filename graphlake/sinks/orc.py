"""Write tables as ZSTD-compressed ORC with bloom filters."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    expr,
    lit,
    nullif,
    regexp_extract,
    substring_index,
)

from graphlake import __version__
from graphlake.functions.binary import to_base64
from graphlake.model import DATASET_TABLES, PERSON_TABLE, Table
from graphlake.operators.frames import create_local_df, union_all
from graphlake.sources.tables import ORC_FOLDER, Archive, list_files
from graphlake.storage import files
from graphlake.storage.exact_dates import (
    EXACT_DATES_FOLDER,
    has_orc_unsafe_date,
    select_side_table_rows,
)
from graphlake.storage.output import OutputFolder

logger = logging.getLogger(__name__)

GROUP_COLUMN = "group_id"
GROUP_PATH_PATTERN = f"/{GROUP_COLUMN}=([^/]+)/[^/]+$"
QUARANTINE_FOLDER = "quarantine"
FILE_INDEX_FOLDER = "meta/files"


def orc_writer(df: DataFrame, bloom: Sequence[str] = ()) -> DataFrameWriter:
    """Return a ZSTD ORC writer with bloom filters on the given columns."""
    writer = df.write.format("orc").option("compression", "zstd")
    return (
        writer.option("orc.bloom.filter.columns", ",".join(bloom)) if bloom else writer
    )


def write_table(df: DataFrame, table: Table, folder: OutputFolder) -> None:
    """Write ``orc/<table>``, partitioned by ``group_id`` if that column is present."""
    partition_columns = [GROUP_COLUMN] if GROUP_COLUMN in df.columns else []
    output_df = df.select(*table.columns, *partition_columns)
    observation = Observation()
    if table.timestamps:
        output_df = output_df.observe(
            observation, count_if(has_orc_unsafe_date(table)).alias("fragile")
        )
    writer = orc_writer(output_df, table.bloom)
    folder.save(
        writer.partitionBy(*partition_columns) if partition_columns else writer,
        ORC_FOLDER,
        table.name,
    )
    if table.timestamps:
        _write_exact_dates(df, table, folder, observation.get["fragile"])


def write_archive(archive: Archive, folder: OutputFolder) -> Archive:
    """Write the seven dataset tables, skipping completed ones, and return the written archive."""
    tables = DATASET_TABLES.values()
    folder.once_each(
        tables, lambda table: write_table(archive[table.name], table, folder)
    )
    return Archive.from_orc(folder.spark, folder.root)


def write_persons(persons_df: DataFrame, sensitive_folder: OutputFolder) -> None:
    """Write the person table, sorted by the base64-encoded digest."""
    write_table(
        persons_df.orderBy(to_base64("sha256_fullname")), PERSON_TABLE, sensitive_folder
    )


def write_quarantine(rejected_df: DataFrame, folder: OutputFolder) -> None:
    """Write rejected messages with their rejection reasons."""
    folder.save(orc_writer(rejected_df), QUARANTINE_FOLDER)


def write_file_index(folder: OutputFolder) -> None:
    """Record each ORC file's table, group and tool version, which Spark cannot write to the footer."""
    index_df = list_files(folder.spark, folder.path(ORC_FOLDER)).select(
        "path",
        "size",
        substring_index("path", "/", 1).alias("table_name"),
        nullif(regexp_extract("path", GROUP_PATH_PATTERN, 1), lit("")).alias(
            GROUP_COLUMN
        ),
        lit(__version__).alias("tool_version"),
    )
    folder.save(index_df.hint("rebalance").write.format("json"), FILE_INDEX_FOLDER)


def count_rows(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` per table, including empty ones, in a single job."""
    zero_counts_df = create_local_df(
        spark, [(name, 0) for name in tables], "table_name string, n bigint"
    )
    tagged_dfs = (
        df.select(lit(name).alias("table_name"), expr("1L AS n"))
        for name, df in tables.items()
    )
    return (
        union_all([zero_counts_df, *tagged_dfs])
        .groupBy("table_name")
        .agg(F.sum("n").alias("row_count"))
    )


def _write_exact_dates(
    df: DataFrame, table: Table, folder: OutputFolder, unsafe_row_count: int
) -> None:
    """Write the exact-dates side table if any row has an ORC-unsafe date or a prior attempt left one."""
    path_parts = (EXACT_DATES_FOLDER, table.name)
    if unsafe_row_count:
        logger.warning(
            "ORC may shift the dates of %d rows; %s has them",
            unsafe_row_count,
            "/".join(path_parts),
        )
    if unsafe_row_count or files.exists(
        folder.spark, folder.path(*path_parts, folder.part)
    ):
        folder.save(
            select_side_table_rows(df, table).write.format("parquet"), *path_parts
        )
