"""Stage journal messages so that all outputs of an export share a single read."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, explode, lit, transform

from graphlake.functions.binary import cut_fullname, pseudonymize_fullname
from graphlake.journal.repair import repair_messages
from graphlake.journal.screening import ENVELOPE_COLUMNS, QUARANTINED_FAULTS, DEDUP_KEY
from graphlake.model import OBJECT_TYPES
from graphlake.operators.frames import first_per_key, coalesce_small_files
from graphlake.storage.scratch import store

QUARANTINE_SECTION = "quarantine"
PERSON_SECTION = "person"
SECTIONS = (*OBJECT_TYPES, QUARANTINE_SECTION, PERSON_SECTION)


@dataclass(frozen=True)
class StagedMessages:
    """Validated, deduplicated messages, partitioned into one section per downstream use."""

    _records: DataFrame

    def kept(self) -> DataFrame:
        """Return the deduplicated valid messages of all types, each with its object as a struct."""
        valid_df = self._records.where(
            ~col("section").isin(QUARANTINE_SECTION, PERSON_SECTION)
        )
        return valid_df.drop("section", "fault", "detail", "raw_value", "fullname")

    def objects(self, object_type: str) -> DataFrame:
        """Return the deduplicated, repaired objects of one type."""
        return repair_messages(self._section(object_type), object_type)

    def rejects(self) -> DataFrame:
        """Return the messages to quarantine."""
        return rejects(self._section(QUARANTINE_SECTION))

    def persons(self) -> DataFrame:
        """Return person table rows for everyone named in a valid message, even a duplicate one."""
        digest = pseudonymize_fullname("fullname").alias("sha256_fullname")
        return self._section(PERSON_SECTION).select("fullname", digest)

    def _section(self, name: str) -> DataFrame:
        return coalesce_small_files(self._records.where(col("section") == name))


@contextmanager
def stage(
    screened: DataFrame,
    sensitive_root: str | None = None,
    sections: Sequence[str] = SECTIONS,
) -> Iterator[StagedMessages]:
    """Deduplicate messages and persons in a single shuffle and store them until the context exits.

    Full names and raw values are only ever stored under ``sensitive_root``, and are dropped if it
    is unset. Only the given ``sections`` are populated.
    """
    if sensitive_root is None:
        screened = screened.withColumns(
            {
                "fullnames": array().cast("array<binary>"),
                "raw_value": lit(None).cast("string"),
            }
        )
    is_quarantined = col("fault").isin(*QUARANTINED_FAULTS)
    # Each message explodes into one record for itself (null fullname) and one per person.
    fullnames = concat(
        array(lit(None).cast("binary")), transform("fullnames", cut_fullname)
    )
    message_columns = [name for name in screened.columns if name != "fullnames"]
    records = (
        screened.where(col("fault").isNull() | is_quarantined)
        .withColumn("fullname", explode(fullnames))
        .selectExpr(
            f"CASE WHEN fullname IS NOT NULL THEN '{PERSON_SECTION}'"
            f" WHEN fault IS NOT NULL THEN '{QUARANTINE_SECTION}' ELSE topic END AS section",
            "IF(fault IS NULL, NULL, log_offset) AS reject_offset",
            "fullname",
            *(
                f"IF(fullname IS NULL, {name}, NULL) AS {name}"
                for name in message_columns
            ),
        )
        .where(col("section").isin(*sections))
    )
    dedup_columns = ["section", *DEDUP_KEY, "reject_offset", "fullname"]
    deduplicated_df = first_per_key(records, dedup_columns, "log_offset").drop(
        "reject_offset"
    )
    staging_table = store(
        deduplicated_df, under=sensitive_root, partition_by=["section"]
    )
    try:
        yield StagedMessages(staging_table.frame)
    finally:
        staging_table.drop()


def rejects(screened: DataFrame) -> DataFrame:
    """Return the quarantine table rows: malformed messages and invalid directories."""
    quarantined_df = screened.where(col("fault").isin(*QUARANTINED_FAULTS))
    return quarantined_df.select(
        *ENVELOPE_COLUMNS, col("fault").alias("reason"), "detail", "raw_value"
    )
