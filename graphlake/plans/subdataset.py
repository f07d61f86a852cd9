"""Extract subdatasets from a larger dataset."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from graphlake.functions.ids import origin_node_id, owner_hash, owner_node
from graphlake.graph.reach import find_reachable_nodes
from graphlake.model import DATASET_TABLES, Table
from graphlake.operators.key_sets import KeySet
from graphlake.sinks.catalog import open_tables, register_tables
from graphlake.sinks.graph_files import ID_LIST_FOLDER, UNCOMPRESSED, write_lines
from graphlake.sinks.orc import write_table
from graphlake.sources.lists import parse_id_fields, read_list
from graphlake.sources.tables import Archive
from graphlake.storage.output import STATE_FOLDER, OutputFolder
from graphlake.storage.scratch import materialize, scratch_scope, store_result
from graphlake.studies.popularity import select_popular_overall

# Revisions and releases are filtered out unless they have a message shorter than this.
MAX_MESSAGE_BYTES = 100_000
# Number of most popular origins per site to include in a teaser dataset.
TEASER_COUNTS = {"hub": 900, "distro": 100}

ORIGIN_LIST_FOLDER = "lists/origins"


def get_subdataset_tables(tables: Iterable[Table]) -> list[Table]:
    """Return the given dataset or export tables, excluding ``revision_extra_headers``."""
    return [table for table in tables if table.name != "revision_extra_headers"]


def build_subdataset(
    spark: SparkSession,
    base_database: str,
    id_list_path: str,
    database: str,
    output: str,
    tables: Sequence[Table] = tuple(DATASET_TABLES.values()),
) -> None:
    """Create a database of the rows whose owner hash is in the text file ``id_list_path``.

    Ids are matched by hash only; their kind is ignored. The list is saved with the subdataset, and
    a rerun resumes from that copy and skips completed tables.
    """
    base_tables = open_tables(spark, base_database, tables)
    folder = OutputFolder.claim(spark, output, database)
    ids_df = _load_or_save_ids(folder, lambda: read_list(spark, id_list_path))
    _write_subset(
        base_tables,
        tables,
        KeySet(parse_id_fields(ids_df).select("hash")),
        owner_hash,
        folder,
        database,
    )


def build_teaser(
    archive: Archive,
    rankings_df: DataFrame,
    database: str,
    output: str,
    counts: Mapping[str, int] = TEASER_COUNTS,
) -> None:
    """Create a database of the most popular origins and all nodes reachable from them."""
    folder = OutputFolder.claim(archive.spark, output, database)

    def compute_reachable_nodes() -> DataFrame:
        urls_df = materialize(
            select_popular_overall(rankings_df, archive.visit_statuses, counts)
        )
        write_lines(
            urls_df.orderBy("url"), folder, ORIGIN_LIST_FOLDER, codec=UNCOMPRESSED
        )
        seeds_df = urls_df.select(origin_node_id("url").alias("node"))
        return store_result(
            archive.spark, lambda: find_reachable_nodes(archive, seeds_df)
        ).frame.orderBy("node")

    node_keys = KeySet(_load_or_save_ids(folder, compute_reachable_nodes))
    _write_subset(
        archive, list(DATASET_TABLES.values()), node_keys, owner_node, folder, database
    )


def _load_or_save_ids(
    folder: OutputFolder, compute_ids: Callable[[], DataFrame]
) -> DataFrame:
    """Return the id list saved with the subdataset, computing and saving it on the first run."""
    folder.once(
        "ids",
        lambda: write_lines(compute_ids(), folder, ID_LIST_FOLDER, codec=UNCOMPRESSED),
    )
    return read_list(folder.spark, folder.path(ID_LIST_FOLDER))


def _write_subset(
    base_tables: Archive | Mapping[str, DataFrame],
    tables: Sequence[Table],
    key_set: KeySet,
    get_join_key: Callable[[Table], Column],
    folder: OutputFolder,
    database: str,
) -> None:
    def write_filtered_table(table: Table) -> None:
        df = base_tables[table.name]
        if "message" in table.columns:
            df = df.where(octet_length("message") < MAX_MESSAGE_BYTES)
        with scratch_scope(folder.spark):
            df = key_set.keep(df, get_join_key(table), scan_once=True)
            # Rebalance so a small subset is not written to as many files as the full table.
            write_table(df.hint("rebalance", table.owner[1]), table, folder)

    with key_set.shuffled_once():
        folder.once_each(tables, write_filtered_table)
    database_folder = folder.path(STATE_FOLDER, "database")
    register_tables(
        folder.spark, database, folder.root, tables, database_folder=database_folder
    )
