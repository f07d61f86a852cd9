"""Audit reports on an export's message outcomes, key conflicts, repairs and dangling references."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    min_by,
    octet_length,
    posexplode,
    size,
    when,
)

from graphlake.functions.binary import MAX_FULLNAME_BYTES
from graphlake.functions.branches import is_null_branch
from graphlake.functions.dates import is_seconds_out_of_range
from graphlake.graph.links import owners
from graphlake.journal.repair import count_duplicate_entries
from graphlake.journal.rows import EDGE_SOURCE_TYPES, referenced_node_ids
from graphlake.journal.schema import TIMESTAMP_OFFSET_COLUMNS
from graphlake.journal.screening import (
    ENVELOPE_COLUMNS,
    POSITION_COLUMNS,
    DEDUP_KEY,
    filter_valid_messages,
    deduplicate_messages,
    validate_messages,
)
from graphlake.journal.staging import rejects
from graphlake.model import OBJECT_TYPES
from graphlake.operators.frames import union_all
from graphlake.operators.joins import lookup_join, prefilter_for_join
from graphlake.operators.key_sets import KeySet
from graphlake.sinks.orc import write_quarantine
from graphlake.sources.tables import Archive
from graphlake.storage.output import OutputFolder
from graphlake.storage.scratch import materialize, store

# Types whose key is not a hash of the whole object, so different objects can share a key.
NON_UNIQUE_KEY_TYPES = (
    "origin_visit",
    "origin_visit_status",
    "content",
    "skipped_content",
)
REPAIRABLE_TYPES = (
    "origin_visit_status",
    "snapshot",
    "release",
    "revision",
    "directory",
)


def audit_message_outcomes(
    messages: DataFrame, masked: DataFrame | None, sensitive_folder: OutputFolder
) -> DataFrame:
    """Return the outcome of every message and write the rejected ones to quarantine.

    ``outcome`` is ``unknown_topic``, a validation ``fault``, ``duplicate`` or ``kept``. For the
    last two, ``kept_offset`` is the offset of the message retained for that key.
    """
    validated = validate_messages(messages, masked).select(
        *ENVELOPE_COLUMNS, "fault", "detail", "raw_value"
    )
    validated = store(validated, under=sensitive_folder.root).frame
    write_quarantine(rejects(validated), sensitive_folder)

    valid_messages = filter_valid_messages(validated).select(
        *POSITION_COLUMNS, "msg_key"
    )
    first_offsets = valid_messages.groupBy(*DEDUP_KEY).agg(
        F.min("log_offset").alias("kept_offset")
    )
    return union_all(
        [
            lookup_join(valid_messages, first_offsets, DEDUP_KEY).selectExpr(
                *POSITION_COLUMNS,
                "IF(log_offset = kept_offset, 'kept', 'duplicate') AS outcome",
                "kept_offset",
            ),
            validated.where("fault IS NOT NULL").selectExpr(
                *POSITION_COLUMNS, "fault AS outcome"
            ),
            messages.where(~col("topic").isin(*OBJECT_TYPES)).selectExpr(
                *POSITION_COLUMNS, "'unknown_topic' AS outcome"
            ),
        ]
    )


def find_key_conflicts(messages: DataFrame) -> DataFrame:
    """Return keys with conflicting payloads, counting messages that differ from the kept one."""
    variants = (
        filter_valid_messages(
            validate_messages(messages, object_types=NON_UNIQUE_KEY_TYPES)
        )
        .groupBy(*DEDUP_KEY, *NON_UNIQUE_KEY_TYPES)
        .agg(F.count("*").alias("copies"), F.min("log_offset").alias("log_offset"))
    )
    key_stats = variants.groupBy("topic", "partition_id", "msg_key").agg(
        F.sum("copies").alias("message_count"),
        F.count("*").alias("variant_count"),
        F.min("log_offset").alias("first_offset"),
        (F.sum("copies") - min_by("copies", "log_offset")).alias("lost_count"),
    )
    return key_stats.where("variant_count > 1")


def build_repair_report(messages: DataFrame, masked: DataFrame | None) -> DataFrame:
    """Return one row per kept message and required ``repair``, with the occurrence count ``n``."""
    dates = [
        col(f"{name}.{field}")
        for name in TIMESTAMP_OFFSET_COLUMNS
        for field in TIMESTAMP_OFFSET_COLUMNS[name]
    ]
    status = col("origin_visit_status")
    repair_counts = {
        "time_reset": _count_true(
            *(is_seconds_out_of_range(d["timestamp"]["seconds"]) for d in dates)
        ),
        "legacy_offset": _count_true(
            *(d.isNotNull() & d["offset_bytes"].isNull() for d in dates)
        ),
        "name_cut": size(
            F.filter("fullnames", lambda n: octet_length(n) > MAX_FULLNAME_BYTES)
        ),
        "entry_renamed": count_duplicate_entries(col("directory.entries")),
        "null_branch": size(F.filter("snapshot.branches", is_null_branch)),
        "no_type": _count_true(status.isNotNull() & status["type"].isNull()),
    }
    with_counts = filter_valid_messages(
        validate_messages(messages, masked, REPAIRABLE_TYPES)
    ).select(
        *POSITION_COLUMNS,
        "msg_key",
        *(count.cast("bigint").alias(name) for name, count in repair_counts.items()),
    )
    return (
        deduplicate_messages(with_counts)
        .unpivot(POSITION_COLUMNS, list(repair_counts), "repair", "n")
        .where("n > 0")
    )


def find_unresolved_targets(
    messages: DataFrame, masked: DataFrame, archive: Archive
) -> DataFrame:
    """Return nodes referenced by kept messages but missing from those messages and the dataset.

    ``cause`` is ``masked``, ``skipped`` (a skipped file) or ``absent``.
    """
    valid_messages = filter_valid_messages(
        validate_messages(
            messages, masked, (*EDGE_SOURCE_TYPES, "content", "skipped_content")
        )
    )
    deduplicated = deduplicate_messages(
        valid_messages.select(
            *POSITION_COLUMNS,
            "msg_key",
            "owner",
            referenced_node_ids().alias("targets"),
        )
    )
    # Explode the owner (position 0) together with the targets, so each message is read only once.
    exploded_ids = posexplode(concat(array("owner"), coalesce("targets", array())))
    journal_nodes = deduplicated.select(
        "topic", "owner", exploded_ids.alias("place", "node_id")
    ).selectExpr(
        "node_id",
        "IF(place > 0, owner, NULL) AS referrer",
        "IF(place > 0, NULL, topic = 'skipped_content') AS is_skipped",
    )
    missing_from_journal = materialize(
        journal_nodes.distinct()
        .groupBy("node_id")
        .agg(
            F.count("referrer").alias("referrer_count"),
            F.min("is_skipped").alias("is_skipped"),
        )
        .where("referrer_count > 0 AND is_skipped IS NOT FALSE")
    )
    published = prefilter_for_join(
        owners(archive).where("kind <> 'ori'"), missing_from_journal, ["node_id"]
    ).distinct()
    unresolved = missing_from_journal.join(published, "node_id", "anti")
    unresolved = KeySet(masked).flag(unresolved, col("node_id"), "is_masked")
    return unresolved.selectExpr(
        "node_id",
        "referrer_count",
        "IF(is_masked, 'masked', IF(is_skipped, 'skipped', 'absent')) AS cause",
    )


def _count_true(*conditions: Column) -> Column:
    return sum(when(condition, 1).otherwise(0) for condition in conditions)
