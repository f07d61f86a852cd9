"""Entry points for running the journal reports on a folder of Parquet tables."""

from itertools import chain, product
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from graphlake.functions.binary import to_display_types
from graphlake.journal import audits, bounds, identities, mask_lists, persons
from graphlake.model import OBJECT_TYPES
from graphlake.operators.frames import create_local_df
from graphlake.session import run_concurrently
from graphlake.sources.lists import read_named_list
from graphlake.sources.tables import Archive, read_table
from graphlake.storage.output import OutputFolder
from graphlake.storage.scratch import materialize

MARGIN_PERCENTS = (100, 95)


def journal_plan_bounds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each export's next offset ranges, with and without a margin, and count the messages."""
    messages = read_table(spark, data_dir, "journal_messages")
    offsets = read_table(spark, data_dir, "consumer_offsets")
    folder = OutputFolder.fresh(spark, "bounds", output)
    offset_ranges = materialize(bounds.get_partition_offset_ranges(messages))

    def save_and_reload_bounds(plan: tuple[str, int]) -> list[tuple]:
        export_id, percent = plan
        committed = offsets.where(col("export_id") == export_id)
        path = folder.path(f"export_{quote(export_id, safe='')}", f"margin_{percent}")
        bounds.plan_bounds(offset_ranges, committed, percent / 100).save(spark, path)
        return [
            (*plan, *row)
            for row in bounds.Bounds.load(spark, path, OBJECT_TYPES).rows()
        ]

    plans = product(bounds.list_export_ids(offsets), MARGIN_PERCENTS)
    ranges = chain.from_iterable(run_concurrently(spark, save_and_reload_bounds, plans))
    schema = f"export_id string, margin_percent int, {bounds.RANGE_SCHEMA}"
    return bounds.count_messages(messages, create_local_df(spark, ranges, schema))


def journal_replay_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the replay progress and consumer lag per export and topic."""
    messages = read_table(spark, data_dir, "journal_messages")
    return bounds.compute_replay_progress(
        messages, read_table(spark, data_dir, "consumer_offsets")
    )


def journal_message_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each message's outcome and quarantine rejects in the sensitive folder ``output``."""
    return audits.audit_message_outcomes(
        read_table(spark, data_dir, "journal_messages"),
        read_named_list(spark, data_dir, "masked"),
        OutputFolder.fresh(spark, "sensitive_quarantine", output),
    )


def journal_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys with conflicting payloads, where keeping only the first message loses data."""
    return audits.find_key_conflicts(read_table(spark, data_dir, "journal_messages"))


def journal_repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the repairs that each exported object needs."""
    messages = read_table(spark, data_dir, "journal_messages")
    return audits.build_repair_report(
        messages, read_named_list(spark, data_dir, "masked")
    )


def journal_reference_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report objects referenced by new ones but missing from both the export and the dataset."""
    return audits.find_unresolved_targets(
        read_table(spark, data_dir, "journal_messages"),
        read_named_list(spark, data_dir, "masked"),
        Archive.from_parquet(spark, data_dir),
    )


def mask_list_audit(
    spark: SparkSession, data_dir: str, prefix: str | None = None
) -> DataFrame:
    """Report whether each ``masked`` line is an exact node id, and what it masks or misses."""
    return mask_lists.audit_mask_list(
        read_named_list(spark, data_dir, "masked"),
        Archive.from_parquet(spark, data_dir),
        read_table(spark, data_dir, "journal_messages"),
        prefix,
    )


def reidentify_revision_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve published revisions' pseudonyms to hex-encoded full names. For privileged users."""
    revisions = read_table(spark, data_dir, "revisions")
    return to_display_types(
        persons.reidentify_revisions(revisions, _load_persons(spark, data_dir))
    )


def person_identity_groups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group the journal's full names by person, staging data in the sensitive folder ``output``."""
    sensitive_folder = OutputFolder.fresh(spark, "sensitive_identities", output)
    return to_display_types(
        identities.resolve_identities(_load_persons(spark, data_dir), sensitive_folder)
    )


def _load_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_table(spark, data_dir, "journal_messages")
    return persons.build_person_table(
        messages, read_named_list(spark, data_dir, "masked")
    )
