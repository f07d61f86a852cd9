"""Message schemas for each journal topic."""

from graphlake.journal.forms import JsonType, ListType, RecordType, ScalarType, Text

# ISO 8601 with a UTC offset. Groups: year, month, day, hour, minute, second, fraction, offset.
_ISO_TIMESTAMP_PATTERN = r"(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d++))?)?(Z|[+-]\d\d(?::?\d\d)?)"
_NORMALIZED_TIMESTAMP_SQL = (
    f"regexp_replace(@, r'{_ISO_TIMESTAMP_PATTERN}', '$1-$2-$3T$4:$5:$6.$7$8')"
)
_PARSE_TIMESTAMP_SQL = (
    f"try_cast(replace({_NORMALIZED_TIMESTAMP_SQL}, ':.', ':00.') AS TIMESTAMP_LTZ)"
)

TEXT = Text()
HEX = Text("[0-9a-f]*+", "octet_length(@) % 2 = 0")
BYTES = Text("[A-Za-z0-9+/]*+={0,2}", "octet_length(@) % 4 = 0", decoded="unbase64(@)")
TIME = Text(
    _ISO_TIMESTAMP_PATTERN,
    f"{_PARSE_TIMESTAMP_SQL} IS NOT NULL",
    decoded=_PARSE_TIMESTAMP_SQL,
)
INT32 = ScalarType("int")
INT64 = ScalarType("bigint")
MICROSECONDS = ScalarType("int", "@ >= 0 AND @ <= 999999")
BOOLEAN = ScalarType("boolean")


def _record(**fields: JsonType) -> RecordType:
    return RecordType(fields)


PERSON = _record(fullname=BYTES)
TIMESTAMP_WITH_OFFSET = _record(
    timestamp=_record(seconds=INT64, microseconds=MICROSECONDS),
    offset_bytes=BYTES.optional,
    offset=INT32.optional,
    negative_utc=BOOLEAN.optional,
)

MESSAGE_SCHEMAS = {
    "origin": _record(url=TEXT),
    "origin_visit": _record(origin=TEXT, visit=INT64, date=TIME, type=TEXT),
    "origin_visit_status": _record(
        origin=TEXT,
        visit=INT64,
        date=TIME,
        status=TEXT,
        snapshot=HEX.optional,
        type=TEXT.optional,
    ),
    "snapshot": _record(
        id=HEX,
        branches=ListType(
            _record(name=BYTES, target=HEX.optional, target_type=TEXT.optional)
        ),
    ),
    "release": _record(
        id=HEX,
        name=BYTES,
        message=BYTES.optional,
        target=HEX.optional,
        target_type=TEXT,
        author=PERSON.optional,
        date=TIMESTAMP_WITH_OFFSET.optional,
        raw_manifest=BYTES.optional,
    ),
    "revision": _record(
        id=HEX,
        message=BYTES.optional,
        author=PERSON.optional,
        committer=PERSON.optional,
        date=TIMESTAMP_WITH_OFFSET.optional,
        committer_date=TIMESTAMP_WITH_OFFSET.optional,
        directory=HEX,
        type=TEXT,
        parents=ListType(HEX),
        extra_headers=ListType(_record(key=BYTES, value=BYTES)).optional,
        raw_manifest=BYTES.optional,
    ),
    "directory": _record(
        id=HEX,
        entries=ListType(_record(name=BYTES, type=TEXT, target=HEX, perms=INT32)),
        raw_manifest=BYTES.optional,
    ),
    "content": _record(
        sha1=HEX, sha1_git=HEX, sha256=HEX, blake2s256=HEX, length=INT64, status=TEXT
    ),
    "skipped_content": _record(
        sha1=HEX.optional,
        sha1_git=HEX.optional,
        sha256=HEX.optional,
        blake2s256=HEX.optional,
        length=INT64.optional,
        status=TEXT,
        reason=TEXT.optional,
    ),
}

# Object types whose messages must not contain top-level fields outside the schema.
STRICT_SCHEMA_TYPES = ("directory",)

# Fields that identify a person, by object type.
PERSON_FIELDS = {"release": ("author",), "revision": ("author", "committer")}

# Maps each timestamp field to the table columns for its UTC offset and raw offset bytes.
_DATE_OFFSET_COLUMNS = {"date": ("date_offset", "date_raw_offset_bytes")}
_COMMITTER_DATE_OFFSET_COLUMNS = {
    "committer_date": ("committer_offset", "committer_date_raw_offset_bytes")
}
TIMESTAMP_OFFSET_COLUMNS = {
    "release": _DATE_OFFSET_COLUMNS,
    "revision": _DATE_OFFSET_COLUMNS | _COMMITTER_DATE_OFFSET_COLUMNS,
}
