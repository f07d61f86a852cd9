"""Repair data from legacy or faulty producers so that the affected objects need not be dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    nullif,
    sha1,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from graphlake.functions import bind
from graphlake.functions.dates import (
    epoch_to_timestamp,
    offset_bytes,
    parse_offset_minutes,
)
from graphlake.journal.schema import TIMESTAMP_OFFSET_COLUMNS
from graphlake.journal.screening import ENVELOPE_COLUMNS

# Type precedence for deciding which duplicate entry keeps its name. Unlisted types rank last.
ENTRY_TYPE_ORDER = ("rev", "dir", "file")
RENAME_SUFFIX_DIGITS = 10


def repair_messages(messages: DataFrame, object_type: str) -> DataFrame:
    """Convert valid messages of one type into repaired objects with all their main table's columns.

    The ``branches``, ``parents``, ``extra_headers`` and ``entries`` columns remain nested.
    """
    objects = messages.select(*ENVELOPE_COLUMNS, "owner", f"{object_type}.*")
    if object_type == "origin":
        return objects.withColumn("id", sha1("url"))
    if object_type == "content":
        return objects.withColumn("data", lit(None).cast("binary"))
    if object_type == "directory":
        return objects.withColumn("entries", rename_duplicate_entries(col("entries")))
    for field, (offset_column, raw_offset_column) in TIMESTAMP_OFFSET_COLUMNS.get(
        object_type, {}
    ).items():
        date_struct = col(field)
        timestamp = epoch_to_timestamp(
            date_struct["timestamp"]["seconds"],
            date_struct["timestamp"]["microseconds"],
        )
        objects = objects.withColumns(
            {field: timestamp, raw_offset_column: _raw_offset_bytes(date_struct)}
        )
        objects = objects.withColumn(
            offset_column, parse_offset_minutes(raw_offset_column)
        )
    return objects


def count_duplicate_entries(entries: Column) -> Column:
    """Count the directory entries whose name duplicates an earlier entry's."""
    # Cast to string so array_distinct hashes the names; binary values are compared pairwise.
    return size(entries) - size(array_distinct(entries["name"].cast("array<string>")))


def rename_duplicate_entries(entries: Column) -> Column:
    """Append ``_`` and a prefix of the target to all but the first entry with each name."""

    def sort_key(entry: Column) -> Column:
        type_position = nullif(
            array_position(lit(list(ENTRY_TYPE_ORDER)), entry["type"]), lit(0)
        )
        rank = coalesce(type_position, lit(len(ENTRY_TYPE_ORDER) + 1))
        return _entry_struct(entry, entry["name"], rank.alias("rank"))

    def rename_entries(sorted_entries: Column) -> Column:
        def rename_if_duplicate(entry: Column, index: Column) -> Column:
            suffix = concat(
                lit("_"), substring(entry["target"], 1, RENAME_SUFFIX_DIGITS)
            )
            is_duplicate = get(sorted_entries, index - 1)["name"] == entry["name"]
            suffixed_name = concat(entry["name"], suffix.cast("binary"))
            return _entry_struct(
                entry, when(is_duplicate, suffixed_name).otherwise(entry["name"])
            )

        return transform(sorted_entries, rename_if_duplicate)

    sorted_entries = sort_array(transform(entries, sort_key))
    return when(
        count_duplicate_entries(entries) > 0, bind(sorted_entries, rename_entries)
    ).otherwise(entries)


def _entry_struct(entry: Column, name: Column, *extra_fields: Column) -> Column:
    remaining_fields = (
        entry[field].alias(field) for field in ("type", "target", "perms")
    )
    return struct(name.alias("name"), *extra_fields, *remaining_fields)


def _raw_offset_bytes(date_struct: Column) -> Column:
    """Return the raw UTC offset, deriving it from minutes when a legacy producer omitted it."""
    from_minutes = offset_bytes(date_struct["offset"], date_struct["negative_utc"])
    return when(
        date_struct.isNotNull(), coalesce(date_struct["offset_bytes"], from_minutes)
    )
