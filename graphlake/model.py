"""The archive's data model: node kinds, object types and table schemas.

A crawler visits *origins*. A visit records a *snapshot*, whose branches point to *releases* and
*revisions*; a revision has parents and a root *directory* of *contents*. Each of these objects is
a node with id ``arc:1:<kind>:<hash>``, and each table row belongs to one node, its *owner*.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace

# Node id prefix, used unless the session config overrides the scheme and version.
DEFAULT_NODE_PREFIX = "arc:1:"
NODE_PREFIX_SETTING = "spark.graphlake.nodePrefix"

# The three-letter node kind for each object type, branch or release target type, and entry type.
KIND_BY_OBJECT_TYPE = {
    "origin": "ori",
    "snapshot": "snp",
    "release": "rel",
    "revision": "rev",
    "directory": "dir",
    "content": "cnt",
}
KIND_BY_TARGET_TYPE = {
    name: kind for name, kind in KIND_BY_OBJECT_TYPE.items() if name != "origin"
}
KIND_BY_ENTRY_TYPE = {"file": "cnt", "dir": "dir", "rev": "rev"}
KINDS = tuple(KIND_BY_OBJECT_TYPE.values())

# Journal topics, referencing types first. An object is published after everything it references,
# so an export that captures topic end offsets in this order has no dangling references.
OBJECT_TYPES = (
    "origin_visit_status",
    "origin_visit",
    "origin",
    "snapshot",
    "release",
    "revision",
    "directory",
    "skipped_content",
    "content",
)


@dataclass(frozen=True)
class Table:
    """A table with a fixed schema.

    ``owner`` is the kind of node that a row belongs to and the column that identifies it. ``bloom``
    lists the columns that get a Bloom filter. ``identity`` is the deduplication key.
    """

    name: str
    schema: str
    owner: tuple[str, str] | None = None
    bloom: tuple[str, ...] = ()
    identity: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return [column.split()[0] for column in self.schema.split(",")]

    @property
    def timestamps(self) -> list[str]:
        """The names of the timestamp columns."""
        fields = map(str.split, self.schema.split(","))
        return [name for name, data_type in fields if data_type == "timestamp"]


def _index_by_name(*tables: Table) -> dict[str, Table]:
    return {table.name: table for table in tables}


_CONTENT_COLUMNS = "sha1 string, sha1_git string, sha256 string, blake2s256 string, length bigint, status string"

# Tables written by an export: one main table per object type, followed by the relation tables.
EXPORT_TABLES = _index_by_name(
    Table("origin", "id string, url string", owner=("ori", "url"), bloom=("url",)),
    Table(
        "origin_visit",
        "origin string, visit bigint, date timestamp, type string",
        owner=("ori", "origin"),
        bloom=("origin",),
    ),
    Table(
        "origin_visit_status",
        "origin string, visit bigint, date timestamp, status string, snapshot string, type string",
        owner=("ori", "origin"),
        bloom=("origin",),
    ),
    Table("snapshot", "id string", owner=("snp", "id"), bloom=("id",)),
    Table(
        "release",
        "id string, name binary, message binary, target string, target_type string, "
        "author binary, date timestamp, date_offset smallint, date_raw_offset_bytes binary, "
        "raw_manifest binary",
        owner=("rel", "id"),
        bloom=("id", "author", "target"),
    ),
    Table(
        "revision",
        "id string, message binary, "
        "author binary, date timestamp, date_offset smallint, date_raw_offset_bytes binary, "
        "committer binary, committer_date timestamp, committer_offset smallint, "
        "committer_date_raw_offset_bytes binary, "
        "directory string, type string, raw_manifest binary",
        owner=("rev", "id"),
        bloom=("id", "author", "committer", "directory"),
    ),
    Table(
        "directory",
        "id string, raw_manifest binary",
        owner=("dir", "id"),
        bloom=("id",),
    ),
    Table(
        "content",
        f"{_CONTENT_COLUMNS}, data binary",
        owner=("cnt", "sha1_git"),
        bloom=("sha1", "sha1_git", "sha256"),
    ),
    Table(
        "skipped_content",
        f"{_CONTENT_COLUMNS}, reason string",
        owner=("cnt", "sha1_git"),
        bloom=("sha1", "sha1_git", "sha256"),
    ),
    Table(
        "snapshot_branch",
        "snapshot_id string, name binary, target string, target_type string",
        owner=("snp", "snapshot_id"),
        bloom=("snapshot_id", "target"),
    ),
    Table(
        "revision_history",
        "id string, parent_id string, parent_rank int",
        owner=("rev", "id"),
        bloom=("id", "parent_id"),
    ),
    Table(
        "revision_extra_headers",
        "id string, key binary, value binary",
        owner=("rev", "id"),
    ),
    Table(
        "directory_entry",
        "directory_id string, name binary, type string, target string, perms int",
        owner=("dir", "directory_id"),
        bloom=("directory_id", "target"),
    ),
)

# Relation tables written alongside each object type's main table.
RELATION_TABLES = {
    "snapshot": ("snapshot_branch",),
    "revision": ("revision_history", "revision_extra_headers"),
    "directory": ("directory_entry",),
}

PERSON_TABLE = Table(
    "person",
    "fullname binary, sha256_fullname binary",
    bloom=("fullname", "sha256_fullname"),
)

# Maps each of the seven published dataset tables to its source export table.
EXPORT_TABLE_NAMES = {
    "visit_statuses": "origin_visit_status",
    "snapshot_branches": "snapshot_branch",
    "releases": "release",
    "revisions": "revision",
    "revision_history": "revision_history",
    "directory_entries": "directory_entry",
    "file_contents": "content",
}


def _derive_dataset_table(name: str, *key_cols: str, **overrides: str) -> Table:
    return replace(
        EXPORT_TABLES[EXPORT_TABLE_NAMES[name]],
        name=name,
        identity=key_cols,
        **overrides,
    )


DATASET_TABLES = _index_by_name(
    _derive_dataset_table("visit_statuses", "origin", "visit", "date"),
    _derive_dataset_table("snapshot_branches", "snapshot_id", "name"),
    _derive_dataset_table("releases", "id"),
    _derive_dataset_table("revisions", "id"),
    _derive_dataset_table("revision_history", "id", "parent_rank"),
    _derive_dataset_table("directory_entries", "directory_id", "name"),
    _derive_dataset_table("file_contents", "sha1_git", schema=_CONTENT_COLUMNS),
)

# Job input tables that are not part of a dataset.
INPUT_TABLES = _index_by_name(
    Table(
        "journal_messages",
        "topic string, partition_id bigint, log_offset bigint, logged_at timestamp, "
        "msg_key string, msg_value string",
    ),
    Table(
        "consumer_offsets",
        "export_id string, topic string, partition_id bigint, committed_offset bigint",
    ),
    Table("blob_store", "sha1 string, data binary"),
    Table("list_lines", "list_name string, line string"),
    Table("origin_rankings", "url string, site string, lang string, score bigint"),
)


def get_export_tables(*object_types: str) -> list[Table]:
    """Return the export tables for the object types, each main table before its relation tables."""
    return [
        EXPORT_TABLES[name]
        for object_type in object_types
        for name in (object_type, *RELATION_TABLES.get(object_type, ()))
    ]


def object_type_of(table_name: str) -> str:
    """Return the object type whose messages populate the given export table."""
    parent_types = (
        object_type
        for object_type, relations in RELATION_TABLES.items()
        if table_name in relations
    )
    return next(parent_types, table_name)


def resolve_types(
    requested: Iterable[str], excluded: Iterable[str] = ()
) -> tuple[str, ...]:
    """Return the requested object types minus the excluded ones, referencing types first."""
    requested, excluded = set(requested), set(excluded)
    if unknown := sorted((requested | excluded) - set(OBJECT_TYPES)):
        raise ValueError(f"Unknown object types: {', '.join(unknown)}")
    return tuple(name for name in OBJECT_TYPES if name in requested - excluded)
