"""Decode, validate, mask and pseudonymize messages in a single pass without a shuffle."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, expr

from graphlake.functions.binary import pseudonymize_fullname
from graphlake.functions.ids import owner_node
from graphlake.journal.forms import RecordType, ScalarType
from graphlake.journal.schema import STRICT_SCHEMA_TYPES, MESSAGE_SCHEMAS, PERSON_FIELDS
from graphlake.model import EXPORT_TABLES, OBJECT_TYPES
from graphlake.operators.frames import (
    first_per_key,
    can_broadcast,
    repartition_small_input,
    materialize_if_large,
)
from graphlake.operators.joins import lookup_join, sample_for_skew

POSITION_COLUMNS = ["topic", "partition_id", "log_offset"]
DEDUP_KEY = ["topic", "msg_key", "partition_id"]
ENVELOPE_COLUMNS = [*POSITION_COLUMNS, "logged_at", "msg_key"]

ILL_FORMED = "ill_formed"
INVALID_DIRECTORY = "invalid_directory"
MASKED = "masked"
QUARANTINED_FAULTS = (ILL_FORMED, INVALID_DIRECTORY)

_SLASH_IN_NAME_ERROR = "an entry name holds a slash"
_JSON_OPTIONS = (
    "map('columnNameOfCorruptRecord', 'unreadable', 'maxStringLen', '2147483647',"
    " 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# Field name used to wrap a value for parsing. It is random so that producers cannot spoof it.
_SENTINEL_FIELD = f"seal_{secrets.token_hex(12)}"


class MaskList:
    """A mask list shared across :func:`validate_messages` calls, materialized once if large."""

    def __init__(self, masked: DataFrame):
        mask_df = masked.selectExpr("line AS owner", f"'{MASKED}' AS mask")
        self.owners = materialize_if_large(mask_df.distinct())


def validate_messages(
    messages: DataFrame,
    masked: DataFrame | MaskList | None = None,
    object_types: Sequence[str] = OBJECT_TYPES,
) -> DataFrame:
    """Return one validated row per message of the given types. Bad messages never fail the job.

    In addition to ``ENVELOPE_COLUMNS``, each row has:

    - ``fault``: null, or the first that applies of ill-formed, invalid directory and masked;
    - ``detail`` and ``raw_value``: the error and original payload of a message to quarantine;
    - ``owner``: the node that the message describes, used as the lookup key into ``masked``;
    - one struct column per object type, populated only for the message's own type;
    - ``fullnames``: the full names in the message. The structs contain only pseudonyms.
    """
    messages = messages.where(col("topic").isin(*object_types))
    decoded_df = _decode(
        repartition_small_input(messages, *POSITION_COLUMNS), object_types
    )
    validated_df = _pseudonymise(decoded_df, object_types)
    if masked is None:
        return validated_df
    mask_df = (masked if isinstance(masked, MaskList) else MaskList(masked)).owners
    skew_sample = None
    if not can_broadcast(mask_df):
        skew_sample = _decode(sample_for_skew(messages), object_types)
    joined_df = lookup_join(validated_df, mask_df, ["owner"], "left", skew_sample)
    return joined_df.withColumn("fault", coalesce("fault", "mask")).drop("mask")


def filter_valid_messages(validated_df: DataFrame) -> DataFrame:
    """Return the validated messages that have no fault, including duplicates."""
    return validated_df.where("fault IS NULL")


def extract_objects(validated_df: DataFrame, object_type: str) -> DataFrame:
    """Return the valid messages of one type, with the object's fields flattened into columns."""
    topic_df = filter_valid_messages(validated_df).where(col("topic") == object_type)
    return topic_df.select(*ENVELOPE_COLUMNS, "owner", f"{object_type}.*")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by topic, partition and key, keeping the message with the lowest offset."""
    return first_per_key(messages, DEDUP_KEY, "log_offset")


def _decode(messages: DataFrame, object_types: Sequence[str]) -> DataFrame:
    parsed_df = messages.selectExpr(
        "*",
        *(
            f"IF(topic = '{t}', {_parse_json_sql(t, exact=False)}, NULL) AS {t}_json"
            for t in object_types
        ),
    )
    # Wrap the validation result in a generator to block predicate pushdown. Spark would otherwise
    # inline the JSON parsing into every downstream filter condition.
    detail_cases = " ".join(
        f"WHEN '{name}' THEN {_error_detail_sql(name)}" for name in object_types
    )
    checked_df = parsed_df.selectExpr(
        "*", f"explode(array(CASE topic {detail_cases} END)) AS detail"
    )
    is_well_formed = f"detail IS NULL OR detail = '{_SLASH_IN_NAME_ERROR}'"
    decoded_df = checked_df.selectExpr(
        *ENVELOPE_COLUMNS,
        f"CASE WHEN detail = '{_SLASH_IN_NAME_ERROR}' THEN '{INVALID_DIRECTORY}'"
        f" WHEN detail IS NOT NULL THEN '{ILL_FORMED}' END AS fault",
        "detail",
        "IF(detail IS NULL, NULL, msg_value) AS raw_value",
        *(
            f"IF({is_well_formed}, {_body_sql(name)}, NULL) AS {name}"
            for name in object_types
        ),
    )
    owners = (owner_node(EXPORT_TABLES[name], name) for name in object_types)
    return decoded_df.withColumns(
        {
            "owner": coalesce(*owners),
            **{
                name: expr(
                    f"IF(fault IS NULL, {MESSAGE_SCHEMAS[name].value(name)}, NULL)"
                )
                for name in object_types
            },
        }
    )


def _parse_json_sql(object_type: str, exact: bool) -> str:
    """Build SQL that parses ``msg_value`` wrapped in an array and followed by a sentinel element.

    The parser stops after one value, so it would not notice trailing content. The sentinel is the
    second element only if the text before it is exactly one JSON value.
    """
    record_type = RecordType(
        {**MESSAGE_SCHEMAS[object_type].fields, _SENTINEL_FIELD: ScalarType("boolean")}
    )
    wrapped_json = f"""concat('{{"{_SENTINEL_FIELD}":[', msg_value, ',{{"{_SENTINEL_FIELD}":true}}]}}')"""
    schema = (
        f"{_SENTINEL_FIELD} array<{record_type.json_type(exact)}>, unreadable string"
    )
    return f"from_json({wrapped_json}, '{schema}', {_JSON_OPTIONS})"


def _body_sql(object_type: str) -> str:
    return f"get({object_type}_json.{_SENTINEL_FIELD}, 0)"


def _error_detail_sql(object_type: str) -> str:
    """Build SQL that returns the validation error for a message of this type, or null if valid."""
    schema = MESSAGE_SCHEMAS[object_type]
    parsed_col = f"{object_type}_json"
    body = _body_sql(object_type)
    is_parsed = f"get({parsed_col}.{_SENTINEL_FIELD}, 1).{_SENTINEL_FIELD} AND {parsed_col}.unreadable IS NULL AND {body} IS NOT NULL"
    cases = [
        "WHEN msg_value IS NULL THEN 'no value'",
        f"WHEN ({is_parsed}) IS NOT TRUE THEN 'not a JSON object with the expected types'",
    ]
    if object_type in STRICT_SCHEMA_TYPES:
        unknown_fields = (
            f"array_except(json_object_keys(msg_value), array{tuple(schema.fields)})"
        )
        cases.append(f"WHEN size({unknown_fields}) > 0 THEN 'unlisted field'")
    field_error_cases = " ".join(
        f"WHEN NOT {check} THEN 'missing or malformed field: {name}'"
        for name, check in schema.checks("typed", exact=True).items()
    )
    cases.append(
        f"WHEN NOT {schema.check(body, exact=False)} THEN get(transform("
        f"{_parse_json_sql(object_type, exact=True)}.{_SENTINEL_FIELD}, typed -> CASE {field_error_cases} END), 0)"
    )
    schema_error = f"CASE {' '.join(cases)} END"
    if object_type != "directory":
        return schema_error
    has_slash = (
        f"exists({body}.entries, entry -> contains(unbase64(entry.name), X'2F'))"
    )
    return f"coalesce({schema_error}, IF({has_slash}, '{_SLASH_IN_NAME_ERROR}', NULL))"


def _pseudonymise(decoded_df: DataFrame, object_types: Sequence[str]) -> DataFrame:
    fullnames, object_cols = [], {}
    for object_type in object_types:
        for field in PERSON_FIELDS.get(object_type, ()):
            fullname = col(f"{object_type}.{field}.fullname")
            fullnames.append(fullname)
            object_col = object_cols.get(object_type, col(object_type))
            object_cols[object_type] = object_col.withField(
                field, pseudonymize_fullname(fullname)
            )
    non_null_fullnames = array_compact(array(*fullnames).cast("array<binary>"))
    return decoded_df.withColumns({**object_cols, "fullnames": non_null_fullnames})
