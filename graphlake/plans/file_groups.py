"""Validate the file groups of an export written with per-file row limits."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, regexp_extract

from graphlake.model import Table, get_export_tables
from graphlake.operators.frames import create_local_df, union_all
from graphlake.sinks.orc import GROUP_PATH_PATTERN
from graphlake.sources.tables import scan_orc


def check_file_groups(
    spark: SparkSession, root: str, object_types: Iterable[str]
) -> DataFrame:
    """Return the row count, file count and maximum rows per file for each table of these types.

    ``stray_rows`` counts the relation rows whose parent object is not in their group's main file.
    """
    object_counts_df = union_all(
        _count_objects_per_file(spark, root, table).withColumn(
            "object_type", lit(object_type)
        )
        for object_type in object_types
        for table in get_export_tables(object_type)
    )
    join_keys = ["object_type", "group_id", "id"]
    parent_keys_df = object_counts_df.where("table_name = object_type").selectExpr(
        *join_keys, "true AS at_home"
    )
    per_file_df = (
        object_counts_df.join(parent_keys_df.distinct(), join_keys, "left")
        .groupBy("table_name", "file")
        .agg(F.sum("count").alias("rows"), expr("sum(IF(at_home, 0, count)) AS strays"))
    )
    zero_counts = [(table.name, 0, 0) for table in get_export_tables(*object_types)]
    zero_counts_df = create_local_df(
        spark, zero_counts, "table_name string, rows bigint, strays bigint"
    )
    return (
        union_all([zero_counts_df, per_file_df])
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            count("file").alias("file_count"),
            F.max("rows").alias("max_file_rows"),
            F.sum("strays").alias("stray_rows"),
        )
    )


def _count_objects_per_file(spark: SparkSession, root: str, table: Table) -> DataFrame:
    df = scan_orc(spark, root, table)
    ids_with_file_df = df.selectExpr(
        "_metadata.file_path AS file", f"{table.owner[1]} AS id"
    )
    group_id = regexp_extract("file", GROUP_PATH_PATTERN, 1)
    counts_df = ids_with_file_df.groupBy("file", "id").count()
    return counts_df.withColumns({"table_name": lit(table.name), "group_id": group_id})
