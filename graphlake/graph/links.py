"""Derive graph nodes and edges from the dataset's tables.

Each row has one owner node and at most one outgoing edge. A null target, an unknown type or an
unresolved alias produces no edge. Destination nodes may be missing from the dataset, and the
graph may contain cycles.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from graphlake.functions.binary import to_base64
from graphlake.functions.ids import (
    entry_kind,
    node_id,
    origin_node_id,
    owner_node,
    pack_node_id,
    target_kind,
)
from graphlake.graph.aliases import with_resolved_targets
from graphlake.model import DATASET_TABLES
from graphlake.operators.frames import union_all
from graphlake.sources.tables import Archive

# Maps each table that can produce edges to the column holding the destination hash.
TARGET_COLUMNS = {
    "visit_statuses": "snapshot",
    "snapshot_branches": "target",
    "releases": "target",
    "revisions": "directory",
    "revision_history": "parent_id",
    "directory_entries": "target",
}
HISTORY_TABLES = ("snapshot_branches", "releases", "revision_history")

_EDGE_ATTRIBUTE_TYPES = {"name": "binary", "perms": "int", "parent_rank": "int"}


def build_graph_rows(
    archive: Archive, tables: Iterable[str] = DATASET_TABLES, with_aliases: bool = True
) -> DataFrame:
    """Map each table row to its owner ``src`` and edge destination ``dst`` (null if no edge).

    The other columns are ``table_name``, ``src_kind``, ``dst_kind`` and the optional edge
    attributes ``name``, ``perms`` and ``parent_rank``. Kinds are mostly literals, so filtering on
    them prunes entire table scans.

    An alias only duplicates the edge of its resolved branch under another name. Jobs that only
    need connectivity pass ``with_aliases=False``, which omits alias edges and avoids a join.
    """
    return union_all(
        _to_graph_rows(archive[name], name, with_aliases) for name in tables
    )


def build_edges(
    archive: Archive, tables: Iterable[str] = TARGET_COLUMNS, with_aliases: bool = True
) -> DataFrame:
    """Return the rows of :func:`build_graph_rows` that have an edge, without deduplicating."""
    return build_graph_rows(archive, tables, with_aliases).where("dst IS NOT NULL")


def build_labelled_edges(archive: Archive) -> DataFrame:
    """Return the edge list: ``src``, ``dst``, ``label`` (the base64 edge name) and ``perms``."""
    return build_edges(archive).select(
        "src", "dst", to_base64("name").alias("label"), "perms"
    )


def owners(archive: Archive) -> DataFrame:
    """Return the ``kind`` and ``node_id`` of each row's owner node."""
    return union_all(
        archive[name]
        .select(lit(table.owner[0]), owner_node(table))
        .toDF("kind", "node_id")
        for name, table in DATASET_TABLES.items()
    )


def origins(archive: Archive) -> DataFrame:
    """Return each distinct visited ``origin`` with its ``node`` id."""
    urls = archive.visit_statuses.select("origin").distinct()
    return urls.withColumn("node", origin_node_id("origin"))


def explode_endpoints(graph_rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot ``src`` and ``dst`` into ``node_id`` and ``is_owner`` in a single scan."""
    endpoints = graph_rows.selectExpr(
        "stack(2, src, true, dst, false) AS (node_id, is_owner)", *extra_columns
    )
    return endpoints.where("node_id IS NOT NULL")


def with_packed_endpoints(graph_rows: DataFrame) -> DataFrame:
    """Encode ``src`` and ``dst`` with :func:`graphlake.functions.ids.pack_node_id`."""
    return graph_rows.withColumns(
        {column: pack_node_id(column) for column in ("src", "dst")}
    )


def _to_graph_rows(df: DataFrame, table_name: str, with_aliases: bool) -> DataFrame:
    table = DATASET_TABLES[table_name]
    kind = lit(None).cast("string")
    target = col(TARGET_COLUMNS[table_name]) if table_name in TARGET_COLUMNS else kind
    attributes = []
    match table_name:
        case "visit_statuses":
            kind = lit("snp")
        case "snapshot_branches":
            df, prefix = (
                (with_resolved_targets(df), "end.") if with_aliases else (df, "")
            )
            kind, attributes = target_kind(f"{prefix}target_type"), ["name"]
            target = expr(f"IF(octet_length({prefix}name) > 0, {prefix}target, NULL)")
        case "releases":
            kind = target_kind("target_type")
        case "revisions":
            kind = lit("dir")
        case "revision_history":
            kind, attributes = lit("rev"), ["parent_rank"]
        case "directory_entries":
            kind, attributes = entry_kind("type"), ["name", "perms"]
    endpoints = [owner_node(table).alias("src"), node_id(kind, target).alias("dst")]
    missing_attributes = [
        name for name in _EDGE_ATTRIBUTE_TYPES if name not in attributes
    ]
    return df.select(*endpoints, kind.alias("dst_kind"), *attributes).selectExpr(
        f"'{table_name}' AS table_name",
        f"'{table.owner[0]}' AS src_kind",
        "*",
        *(
            f"CAST(NULL AS {_EDGE_ATTRIBUTE_TYPES[name]}) AS {name}"
            for name in missing_attributes
        ),
    )
