"""Node ids of the form ``<prefix><kind>:<hash>``, by default ``arc:1:<kind>:<hash>``."""

from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    sha1,
    substr,
    substring,
    unhex,
    when,
)

from graphlake.functions import ColumnOrName, as_column
from graphlake.model import (
    DEFAULT_NODE_PREFIX,
    KIND_BY_ENTRY_TYPE,
    KIND_BY_TARGET_TYPE,
    KINDS,
    NODE_PREFIX_SETTING,
    Table,
)

KIND_AND_HASH = f"(?:{'|'.join(KINDS)}):[0-9a-f]{{40}}"
_KIND_LENGTH = 3
# In a packed id, the marker byte after the kind indicates how the hash is encoded.
_AS_BYTES, _AS_TEXT = b"#", b":"


def get_node_prefix() -> str:
    """Return the node id prefix from the active session's ``spark.graphlake.nodePrefix``."""
    return SparkSession.active().conf.get(NODE_PREFIX_SETTING, DEFAULT_NODE_PREFIX)


def node_id(kind: Column | str, digest: ColumnOrName) -> Column:
    """Build a node id, null if the kind or hash is null. A ``str`` kind is a three-letter code."""
    if isinstance(kind, str):
        return concat(lit(f"{get_node_prefix()}{kind}:"), digest)
    return concat(lit(get_node_prefix()), kind, lit(":"), digest)


def origin_node_id(url: ColumnOrName) -> Column:
    """Build an origin's node id from the SHA-1 of its URL."""
    return node_id("ori", sha1(url))


def node_kind(node: ColumnOrName) -> Column:
    """Extract the three-letter kind from a node id."""
    return substring(node, len(get_node_prefix()) + 1, _KIND_LENGTH)


def node_hash(node: ColumnOrName) -> Column:
    """Extract the hash from a node id."""
    return substr(node, lit(len(get_node_prefix()) + _KIND_LENGTH + 2))


def pack_node_id(node: ColumnOrName) -> Column:
    """Pack a node id into half the bytes for shuffle-heavy jobs. Distinct ids remain distinct.

    A hash that is not 40 lowercase hex digits is stored unchanged.
    """
    digest = node_hash(node)
    as_bytes = concat(lit(_AS_BYTES), unhex(digest))
    as_text = concat(lit(_AS_TEXT), digest.cast("binary"))
    packed_hash = when(digest.rlike(r"\A[0-9a-f]{40}\z"), as_bytes).otherwise(as_text)
    return concat(node_kind(node).cast("binary"), packed_hash)


def packed_node_kind(packed_id: ColumnOrName) -> Column:
    """Extract the three-letter kind from an id packed by :func:`pack_node_id`."""
    return substring(packed_id, 1, _KIND_LENGTH).cast("string")


def unpack_node_id(packed_id: ColumnOrName) -> Column:
    """Decode an id packed by :func:`pack_node_id` back into a node id."""
    marker = substring(packed_id, _KIND_LENGTH + 1, 1)
    digest = substr(packed_id, lit(_KIND_LENGTH + 2))
    hash_text = when(marker == lit(_AS_BYTES), lower(F.hex(digest))).otherwise(
        digest.cast("string")
    )
    return node_id(packed_node_kind(packed_id), hash_text)


def is_node_id(text: ColumnOrName) -> Column:
    """Check whether the entire string is a node id with a known kind and 40 lowercase hex digits."""
    return as_column(text).rlike(rf"\A\Q{get_node_prefix()}\E{KIND_AND_HASH}\z")


def target_kind(target_type: ColumnOrName) -> Column:
    """Map a branch or release target type to a node kind; null for aliases and unknown types."""
    return _map_values(target_type, KIND_BY_TARGET_TYPE)


def entry_kind(entry_type: ColumnOrName) -> Column:
    """Map a directory entry type to a node kind; null for unknown types."""
    return _map_values(entry_type, KIND_BY_ENTRY_TYPE)


def owner_hash(table: Table, within: str | None = None) -> Column:
    """Return the hash of a row's owner node. ``within`` names the parent struct, if nested."""
    kind, column_name = table.owner
    column = F.col(f"{within}.{column_name}" if within else column_name)
    return sha1(column) if kind == "ori" else column


def owner_node(table: Table, within: str | None = None) -> Column:
    """Return the id of a row's owner node. ``within`` names the parent struct, if nested."""
    return node_id(table.owner[0], owner_hash(table, within))


def _map_values(col: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    col = as_column(col)
    (first_key, first_value), *remaining = mapping.items()
    mapped = when(col == first_key, first_value)
    for key, value in remaining:
        mapped = mapped.when(col == key, value)
    return mapped
