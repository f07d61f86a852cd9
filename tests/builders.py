"""Builders for test tables and journal messages. All names, addresses and URLs are synthetic."""

import base64
import hashlib
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from graphlake.model import DATASET_TABLES, INPUT_TABLES

ALL_TABLES = DATASET_TABLES | INPUT_TABLES
JOURNAL_START = datetime(2025, 2, 20, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def digest(name: object) -> str:
    """Return a deterministic object ID for a human-readable name."""
    return hashlib.sha1(str(name).encode()).hexdigest()


def node(kind: str, name: object) -> str:
    """Return the node ID for a human-readable name. For origins, pass the URL as the name."""
    return f"arc:1:{kind}:{digest(name)}"


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a flat DDL schema string."""
    fields = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all tables to a directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, table in ALL_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), table.schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_message(
    topic: str,
    offset: int,
    value: dict | str | None,
    key: str | None = None,
    partition: int = 0,
) -> tuple:
    """Build a journal message row. The default key is unique per offset."""
    payload = json.dumps(value) if isinstance(value, dict) else value
    logged_at = JOURNAL_START + timedelta(hours=offset % 400)
    return (topic, partition, offset, logged_at, key or f"key-{offset}", payload)


def make_git_date(
    seconds: int, microseconds: int = 0, raw: bytes | None = b"+0000", **legacy_fields
) -> dict:
    timestamp = {"seconds": seconds, "microseconds": microseconds}
    return {
        "timestamp": timestamp,
        "offset_bytes": None if raw is None else b64(raw),
        **legacy_fields,
    }


def person(fullname: bytes) -> dict:
    return {"fullname": b64(fullname)}


def make_visit_status(
    url: str, visit: int = 1, date: str = "2025-02-01T10:00:00+00:00", **fields
) -> dict:
    return {
        "origin": url,
        "visit": visit,
        "date": date,
        "status": "full",
        "type": "git",
        **fields,
    }


def make_branch(
    name: bytes, target: object, target_type: str | None = "revision"
) -> dict:
    """Build a branch for a snapshot message. A ``bytes`` target creates an alias."""
    if isinstance(target, bytes):
        return {"name": b64(name), "target": target.hex(), "target_type": "alias"}
    return {
        "name": b64(name),
        "target": target and digest(target),
        "target_type": target_type,
    }


def make_snapshot(name: object, *branches: dict) -> dict:
    return {"id": digest(name), "branches": list(branches)}


def make_release(name: object, **fields) -> dict:
    return {"id": digest(name), "name": b64(b"v1"), "target_type": "revision", **fields}


def make_revision(name: object, *parents: object, **fields) -> dict:
    required_fields = {"id": digest(name), "directory": digest("root"), "type": "git"}
    return {
        **required_fields,
        "parents": [digest(parent) for parent in parents],
        **fields,
    }


def make_entry(
    name: bytes, target: object, entry_type: str = "file", perms: int = 0o100644
) -> dict:
    return {
        "name": b64(name),
        "type": entry_type,
        "target": digest(target),
        "perms": perms,
    }


def make_directory(name: object, *entries: dict, **fields) -> dict:
    return {"id": digest(name), "entries": list(entries), **fields}


def make_content(name: object, **fields) -> dict:
    checksums = {
        algorithm: digest((algorithm, name))
        for algorithm in ("sha1", "sha256", "blake2s256")
    }
    return {
        **checksums,
        "sha1_git": digest(name),
        "length": 3,
        "status": "visible",
        **fields,
    }


def make_revision_row(revision_id: str, **values) -> tuple:
    """Build a ``revisions`` table row. Optional columns default to null."""
    values = {"id": revision_id, "directory": digest("root"), "type": "git", **values}
    return tuple(values.get(name) for name in DATASET_TABLES["revisions"].columns)
