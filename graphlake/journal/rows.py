"""Convert journal objects to table rows and graph edges."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    octet_length,
    posexplode,
    transform,
    when,
)

from graphlake.functions.branches import (
    resolve_branch_aliases,
    is_null_branch,
    drop_null_branches,
)
from graphlake.functions.ids import entry_kind, node_id, target_kind
from graphlake.model import Table
from graphlake.operators.joins import lookup_join, prefilter_for_join

# Object types that have outgoing edges.
EDGE_SOURCE_TYPES = (
    "origin_visit_status",
    "snapshot",
    "release",
    "revision",
    "directory",
)

# Maps each relation table to the array column to explode and the expressions to select from it.
_RELATIONS = {
    "snapshot_branch": ("branches", ["id AS snapshot_id", "item.*"]),
    "revision_history": (
        "parents",
        ["id", "item AS parent_id", "item_index AS parent_rank"],
    ),
    "revision_extra_headers": ("extra_headers", ["id", "item.*"]),
    "directory_entry": ("entries", ["id AS directory_id", "item.*"]),
}


def build_table_rows(
    objects: DataFrame, table: Table, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Convert repaired objects to rows of one of their type's export tables.

    ``extra_columns`` lists additional columns to include: any object column, or ``item_index``,
    which is the position in the exploded array for a relation table and 0 for a main table.
    """
    if table.name not in _RELATIONS:
        return objects.withColumn("item_index", lit(0)).select(
            *table.columns, *extra_columns
        )
    array_col, select_exprs = _RELATIONS[table.name]
    exploded_df = objects.select("*", posexplode(array_col).alias("item_index", "item"))
    if table.name == "snapshot_branch":
        exploded_df = exploded_df.where(~is_null_branch(col("item")))
    return exploded_df.selectExpr(*select_exprs, *extra_columns)


def relation_row_count(object_types: Sequence[str]) -> Column:
    """Return the number of relation table rows produced by a validated message of these types."""
    arrays_by_type = {
        "snapshot": [drop_null_branches(col("snapshot.branches"))],
        "revision": ["revision.parents", "revision.extra_headers"],
        "directory": ["directory.entries"],
    }
    sizes = (
        array_size(array_col)
        for name in object_types
        for array_col in arrays_by_type.get(name, [])
    )
    return sum((coalesce(size, lit(0)) for size in sizes), lit(0).cast("bigint"))


def attach_blob_data(contents: DataFrame, blobs: DataFrame) -> DataFrame:
    """Populate each content's ``data`` from the blob store, leaving it null for missing blobs."""
    filtered_blobs = prefilter_for_join(
        blobs.select("sha1", "data"), contents, ["sha1"]
    )
    return lookup_join(contents.drop("data"), filtered_blobs, ["sha1"], "left")


def build_object_edges(objects: DataFrame, object_type: str) -> DataFrame:
    """Return the edges of repaired objects: ``src``, ``dst`` and, if applicable, name and perms."""
    if object_type == "snapshot":
        resolved_branches = arrays_zip(
            col("branches"), resolve_branch_aliases(col("branches")).alias("ends")
        )
        edges = (
            objects.select("owner", inline(resolved_branches))
            .where(octet_length("ends.name") > 0)
            .select("owner", _branch_target(col("ends")).alias("dst"), "branches.name")
        )
    elif object_type == "directory":
        edges = objects.select("owner", explode("entries").alias("entry")).select(
            "owner",
            _entry_target(col("entry")).alias("dst"),
            "entry.name",
            "entry.perms",
        )
    else:
        edges = objects.select(
            "owner", explode(_target_node_ids(object_type, col)).alias("dst")
        )
    return edges.withColumnRenamed("owner", "src").where("dst IS NOT NULL")


def referenced_node_ids() -> Column:
    """Return the distinct target node ids referenced by a validated message of any type."""
    targets = (
        when(col("topic") == name, _target_node_ids(name, col(name).getField))
        for name in EDGE_SOURCE_TYPES
    )
    return array_compact(array_distinct(coalesce(*targets)))


def _target_node_ids(object_type: str, get_field: Callable[[str], Column]) -> Column:
    """Return an array of target node ids, with nulls for aliases, null targets and unknown types."""
    match object_type:
        case "origin_visit_status":
            return array(node_id("snp", get_field("snapshot")))
        case "snapshot":
            return transform(get_field("branches"), _branch_target)
        case "release":
            return array(
                node_id(target_kind(get_field("target_type")), get_field("target"))
            )
        case "revision":
            parents = transform(
                get_field("parents"), lambda parent: node_id("rev", parent)
            )
            return concat(array(node_id("dir", get_field("directory"))), parents)
        case "directory":
            return transform(get_field("entries"), _entry_target)
    raise ValueError(f"Objects of type {object_type} point to nothing")


def _branch_target(branch: Column) -> Column:
    return node_id(target_kind(branch["target_type"]), branch["target"])


def _entry_target(entry: Column) -> Column:
    return node_id(entry_kind(entry["type"]), entry["target"])
