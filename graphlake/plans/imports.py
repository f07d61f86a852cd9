"""Import graph text files and raw blob files into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from graphlake.functions.ids import node_hash, node_kind
from graphlake.model import INPUT_TABLES, Table
from graphlake.sinks.orc import write_table
from graphlake.sources.blobs import read_blob_folder
from graphlake.sources.graph_files import parse_edge_lines, read_graph_lines
from graphlake.sources.tables import read_orc, read_table
from graphlake.storage.output import OutputFolder
from graphlake.storage.scratch import store

_ENDPOINT_SCHEMA = "kind string, id string, target_kind string, target string"


def _edge_table(name: str, extra_columns: str = "") -> Table:
    return Table(name, _ENDPOINT_SCHEMA + extra_columns, bloom=("id", "target"))


NODE_TABLE = Table("node", "kind string, id string", bloom=("id",))
# Maps each edge table of an imported graph to the SQL predicate that selects its rows.
EDGE_TABLES = {
    _edge_table("origin_snapshot"): "kind = 'ori'",
    _edge_table("snapshot_branch", ", name binary"): "kind = 'snp'",
    _edge_table("release_target"): "kind = 'rel'",
    _edge_table("revision_directory"): "kind = 'rev' AND target_kind = 'dir'",
    _edge_table("revision_parent"): "kind = 'rev' AND target_kind = 'rev'",
    _edge_table("directory_entry", ", name binary, perms int"): "kind = 'dir'",
}


def import_graph(
    spark: SparkSession, graph_folder: str, output: str
) -> dict[str, DataFrame]:
    """Load a folder of node and edge files into ORC tables, and return the tables by name.

    The input is decompressed only once. Nodes are deduplicated, while duplicate edges are kept.
    The import fails if an edge matches no table.
    """
    folder = OutputFolder.for_job(spark, "graph_import", output)
    when_clauses = " ".join(
        f"WHEN {predicate} THEN '{table.name}'"
        for table, predicate in EDGE_TABLES.items()
    )
    unmatched_error = "raise_error(concat_ws(' ', 'No table takes the edge', kind, id, target_kind, target))"
    edges_df = parse_edge_lines(read_graph_lines(spark, graph_folder, "edges")).select(
        *(node_kind("src").alias("kind"), node_hash("src").alias("id")),
        *(node_kind("dst").alias("target_kind"), node_hash("dst").alias("target")),
        expr("unbase64(coalesce(label, '')) AS name"),
        "perms",
    )
    routed_df = edges_df.withColumn(
        "table_name", expr(f"CASE {when_clauses} ELSE {unmatched_error} END")
    )
    stored_edges = store(routed_df, partition_by=["table_name"])

    def get_table_rows(table: Table) -> DataFrame:
        if table in EDGE_TABLES:
            return stored_edges.frame.where(col("table_name") == table.name)
        nodes_df = read_graph_lines(spark, graph_folder, "nodes").distinct()
        return nodes_df.select(
            node_kind("line").alias("kind"), node_hash("line").alias("id")
        )

    tables = [*EDGE_TABLES, NODE_TABLE]
    folder.once_each(
        tables, lambda table: write_table(get_table_rows(table), table, folder)
    )
    stored_edges.drop()
    return {table.name: read_orc(spark, output, table) for table in tables}


def import_blobs(spark: SparkSession, blob_folder: str, output: str) -> DataFrame:
    """Load raw blob files into ``<output>/blob_store.parquet`` and return that table.

    Corrupt files are loaded too. The added ``intact`` column indicates whether the SHA-1 checksum
    of a file's contents matches its name.
    """
    folder = OutputFolder.for_job(spark, "blob_import", output)
    table = INPUT_TABLES["blob_store"]

    def write_blobs() -> None:
        writer = read_blob_folder(spark, blob_folder).write.format("parquet")
        folder.save(writer.option("compression", "zstd"), f"{table.name}.parquet")

    folder.once(table.name, write_blobs)
    return read_table(spark, output, table.name).withColumn(
        "intact", expr("sha1(data) = sha1")
    )
