"""Readers for operator-supplied lists: masked ids, subset ids, origins and people.

A list is a DataFrame with a single ``line`` column. Lines are read verbatim, without trimming.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, split

from graphlake.sources.tables import read_table

# The colon-separated fields of a node id.
ID_FIELDS = ("scheme", "version", "kind", "hash")


def read_named_list(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named list from the ``list_lines`` table in ``data_dir``."""
    lines_df = read_table(spark, data_dir, "list_lines")
    return lines_df.where(col("list_name") == name).select("line")


def read_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a list from a text file or a directory of text files."""
    return spark.read.text(path, lineSep="\n").toDF("line")


def parse_id_fields(lines_df: DataFrame) -> DataFrame:
    """Parse the first four colon-separated fields of each line. Missing fields are null."""
    fields = split("line", ":")
    return lines_df.select(
        *(get(fields, index).alias(name) for index, name in enumerate(ID_FIELDS))
    )
