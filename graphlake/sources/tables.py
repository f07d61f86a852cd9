"""Table readers that use explicit schemas to avoid inference and support empty directories."""

from collections.abc import Callable
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from graphlake.model import (
    DATASET_TABLES,
    EXPORT_TABLES,
    EXPORT_TABLE_NAMES,
    INPUT_TABLES,
    Table,
)
from graphlake.storage import exact_dates, files

ORC_FOLDER = "orc"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the dataset or input table stored at ``<data_dir>/<name>.parquet``."""
    table = (DATASET_TABLES | INPUT_TABLES)[name]
    return spark.read.schema(table.schema).parquet(
        files.join(data_dir, f"{name}.parquet")
    )


def read_orc(spark: SparkSession, root: str, table: Table) -> DataFrame:
    """Read the table at ``<root>/orc/<table>`` with its original timestamps restored."""
    return with_exact_dates(scan_orc(spark, root, table), root, table)


def with_exact_dates(orc_df: DataFrame, root: str, table: Table) -> DataFrame:
    """Restore timestamps that ORC shifted in ``orc_df``, using the side table under ``root``."""
    spark = orc_df.sparkSession
    side_path = files.join(root, exact_dates.EXACT_DATES_FOLDER, table.name)
    if not table.timestamps or not files.exists(spark, side_path):
        return orc_df
    side_df = spark.read.parquet(side_path, recursiveFileLookup=True)
    return exact_dates.restore_exact_dates(orc_df, side_df, table)


def scan_orc(spark: SparkSession, root: str, table: Table) -> DataFrame:
    """Read a table's raw ORC rows across all file groups and batches."""
    path = files.join(root, ORC_FOLDER, table.name)
    return spark.read.schema(table.schema).orc(path, recursiveFileLookup=True)


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list data files with their relative ``path`` and ``size``, without opening them."""
    files_df = spark.read.load(directory, format="binaryFile", recursiveFileLookup=True)
    prefix_length = len(files.qualify_path(spark, directory)) + 1
    return files_df.selectExpr(
        f"substr(path, {prefix_length + 1}) AS path", "length AS size"
    )


class Archive:
    """The seven tables of a dataset, loaded lazily and accessible by attribute or by name.

    Overlapping exports write some objects twice, so any table may contain duplicate rows.
    """

    visit_statuses: DataFrame
    snapshot_branches: DataFrame
    releases: DataFrame
    revisions: DataFrame
    revision_history: DataFrame
    directory_entries: DataFrame
    file_contents: DataFrame

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = cache(open_table)

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Self:
        """Open a directory that contains one ``<table>.parquet`` per table."""
        return cls(spark, lambda name: read_table(spark, data_dir, name))

    @classmethod
    def from_orc(cls, spark: SparkSession, root: str) -> Self:
        """Open a dataset stored as seven ORC tables."""
        return cls(spark, lambda name: read_orc(spark, root, DATASET_TABLES[name]))

    @classmethod
    def from_export(cls, spark: SparkSession, root: str) -> Self:
        """Open an export, mapping seven of its thirteen ORC tables to the dataset tables."""

        def open_table(name: str) -> DataFrame:
            export_df = read_orc(spark, root, EXPORT_TABLES[EXPORT_TABLE_NAMES[name]])
            return export_df.select(*DATASET_TABLES[name].columns)

        return cls(spark, open_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in DATASET_TABLES:
            raise AttributeError(name)
        return self[name]

    def map(self, transform: Callable[[Table, DataFrame], DataFrame]) -> "Archive":
        """Return a new archive with ``transform`` applied to each table."""
        return Archive(
            self.spark, lambda name: transform(DATASET_TABLES[name], self[name])
        )
