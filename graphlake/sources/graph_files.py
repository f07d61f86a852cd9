"""Read graph text files compressed with gzip, zstd or any other codec Spark supports.

A node line is a node id. An edge line is ``<src> <dst> [<base64 name>] [<perms>]``.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import split

from graphlake.operators.frames import create_local_df
from graphlake.storage import files

GRAPH_FOLDER = "edges"
FILE_KINDS = ("nodes", "edges")


def read_graph_lines(
    spark: SparkSession,
    folder: str,
    file_kind: Literal["nodes", "edges"],
    node_type: str = "*",
) -> DataFrame:
    """Read node or edge files into a ``line`` column from a folder with a subfolder per node type.

    Files may be under ``<type>/<kind>/``, or directly under ``<type>/`` as ``*.<kind>.csv*``.
    """
    patterns = [
        files.join(folder, node_type, name)
        for name in (file_kind, f"*.{file_kind}.csv*")
    ]
    if matched_patterns := [
        pattern for pattern in patterns if files.glob_exists(spark, pattern)
    ]:
        return spark.read.text(
            matched_patterns, lineSep="\n", recursiveFileLookup=True
        ).toDF("line")
    return create_local_df(spark, [], "line string")


def parse_edge_lines(lines_df: DataFrame) -> DataFrame:
    """Parse edge lines into ``src``, ``dst``, ``label`` and ``perms`` columns."""
    return lines_df.select(split("line", " ").alias("fields")).selectExpr(
        "get(fields, 0) AS src",
        "get(fields, 1) AS dst",
        "get(fields, 2) AS label",
        "try_cast(get(fields, 3) AS INT) AS perms",
    )
