"""Streaming export that can process the available messages, stop and resume."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, struct

from graphlake.journal.bounds import (
    PARTITION_KEY,
    Bounds,
    get_partition_offset_ranges,
    plan_bounds,
)
from graphlake.journal.persons import build_person_table
from graphlake.journal.repair import repair_messages
from graphlake.journal.rows import relation_row_count
from graphlake.journal.screening import (
    POSITION_COLUMNS,
    DEDUP_KEY,
    filter_valid_messages,
    deduplicate_messages,
    validate_messages,
)
from graphlake.journal.staging import StagedMessages, stage
from graphlake.model import PERSON_TABLE
from graphlake.operators.frames import coalesce_small_files
from graphlake.operators.joins import prefilter_for_join
from graphlake.operators.key_sets import KeySet
from graphlake.plans.export import ExportSettings, ExportWriter
from graphlake.session import run_concurrently
from graphlake.sinks.orc import write_persons, write_quarantine
from graphlake.sources.journal import Journal
from graphlake.storage.output import STATE_FOLDER
from graphlake.storage.scratch import materialize, store
from graphlake.streaming.job import StreamJob, compute_mask_fingerprint
from graphlake.streaming.state import LOOKUP_BUCKETS, KeyedTable

# Batches with more objects than this are hash-partitioned by key into multiple parts.
OBJECTS_PER_PART = 100_000_000

_INDEX_FOLDER = f"{STATE_FOLDER}/keys"
_EXTENTS_FOLDER = f"{STATE_FOLDER}/extents"
_PERSONS_FOLDER = f"{STATE_FOLDER}/persons"


class StreamExport(StreamJob):
    """Writes each micro-batch's new objects to ``batch=<id>-<n>`` partitions of every table.

    An index maps each key to its retained message and the part that contains its object. If a lower
    offset for a key arrives late, or its object is taken down, only that part is rewritten. The
    part's other messages are re-read from ``journal``, which avoids storing a second copy of them.
    """

    def __init__(
        self,
        journal: Journal,
        settings: ExportSettings,
        masked: DataFrame | None = None,
        blobs: DataFrame | None = None,
        buckets: int = LOOKUP_BUCKETS,
    ):
        self._writer = ExportWriter(journal.spark, settings, masked, blobs)
        super().__init__(self._writer.folder)
        self._journal = journal
        self._settings = settings
        self._masked = masked
        self._taken_down = None if masked is None else KeySet(masked)
        self._started_at = self._writer.start()
        self.object_types = settings.chosen_types
        self._index = KeyedTable(
            self.folder, _INDEX_FOLDER, DEDUP_KEY, {"first": F.min}, buckets
        )
        offset_aggs = {"low": F.min, "hi": F.max}
        self._extents = KeyedTable(
            self.folder, _EXTENTS_FOLDER, PARTITION_KEY, offset_aggs
        )
        self._persons = None
        if settings.person_types:
            self._persons = KeyedTable(
                self._writer.sensitive, _PERSONS_FOLDER, PERSON_TABLE.columns
            )

    def process(self, messages_df: DataFrame, batch_id: int) -> None:
        # Offset ranges are merged last, so they act as the batch's commit marker.
        if self._extents.has(batch_id):
            return
        validated_df = validate_messages(messages_df, self._masked, self.object_types)
        with stage(validated_df, self._settings.sensitive_output) as staged:
            steps = (self._export_winners, self._keep_sensitive)
            run_concurrently(
                self.folder.spark, lambda step: step(staged, batch_id), steps
            )
        self._extents.merge(
            get_partition_offset_ranges(messages_df, self.object_types), batch_id
        )

    def drain(self, messages_df: DataFrame) -> None:
        """Export available messages, apply new takedowns, and update the persons and manifest."""
        current_mask = {"fingerprint": compute_mask_fingerprint(self._masked)}
        applied_mask = self.folder.once("mask_list", lambda: current_mask)
        super().drain(messages_df)
        if not self._extents.has(0):
            return
        bounds = plan_bounds(self._extents.read(), object_types=self.object_types)
        if applied_mask != current_mask and self._taken_down is not None:
            self._apply_takedowns(bounds, current_mask["fingerprint"])
        self.folder.stamp("mask_list", current_mask)
        if self._persons is not None:
            write_persons(self._persons.read(), self._writer.sensitive)
        self._writer.finish(self._started_at, "stream", {"kind": "stream"}, bounds)

    def exported(self) -> DataFrame:
        """Return each object's key, ``log_offset``, ``owner``, ``part`` and ``relation_rows``."""
        index_df = self._indexed()
        if self._taken_down is None:
            return index_df
        return self._taken_down.remove(index_df, col("owner"))

    def _indexed(self) -> DataFrame:
        return self._index.read().select(*DEDUP_KEY, "first.*")

    def _keep_sensitive(self, staged: StagedMessages, batch_id: int) -> None:
        quarantine_folder = self._writer.quarantine_folder.for_part("batch", batch_id)
        write_quarantine(staged.rejects(), quarantine_folder)
        if self._persons is not None:
            self._persons.merge(staged.persons(), batch_id)

    def _export_winners(self, staged: StagedMessages, batch_id: int) -> None:
        incoming_df, stale_parts = staged.kept(), []
        batch_keys = store(incoming_df.select(*DEDUP_KEY, "log_offset"))
        if (existing_df := self._index.lookup(batch_keys.frame, batch_id)) is not None:
            matched_df = materialize(batch_keys.frame.join(existing_df, DEDUP_KEY))
            duplicates_df = matched_df.where("log_offset >= first.log_offset")
            incoming_df = incoming_df.join(duplicates_df, DEDUP_KEY, "anti")
            superseded_df = matched_df.where("log_offset < first.log_offset")
            stale_parts = (
                superseded_df.select("topic", "first.part").distinct().collect()
            )

        part_count = max(1, math.ceil(batch_keys.rows / OBJECTS_PER_PART))
        part_col = expr(f"concat('{batch_id}-', pmod(xxhash64(msg_key), {part_count}))")
        upserts = store(
            incoming_df.withColumn("part", part_col),
            partition_by=["topic", "part"],
            parts=collect_set(struct("topic", "part")),
        )
        relation_rows = relation_row_count(self.object_types).alias("relation_rows")
        index_entry = struct("log_offset", "part", "owner", relation_rows).alias(
            "first"
        )
        self._index.merge(upserts.frame.select(*DEDUP_KEY, index_entry), batch_id)

        def write_new_part(topic: str, name: str) -> None:
            part_df = upserts.frame.where(
                (col("topic") == topic) & (col("part") == name)
            )
            self._write_part(coalesce_small_files(part_df), topic, name)

        # The first batch creates a directory for every table, even if the table is empty.
        new_parts = {(topic, "0-0") for topic in self.object_types if batch_id == 0}
        new_parts |= set(map(tuple, upserts.metrics["parts"]))
        run_concurrently(
            self.folder.spark, lambda part: write_new_part(*part), new_parts
        )
        run_concurrently(
            self.folder.spark, lambda part: self._rewrite_part(*part), stale_parts
        )

    def _apply_takedowns(self, bounds: Bounds, reason: str) -> None:
        taken_down_df = self._taken_down.keep(self._indexed(), col("owner"))
        stale_parts = taken_down_df.select("topic", "part").distinct().collect()
        run_concurrently(
            self.folder.spark, lambda part: self._rewrite_part(*part), stale_parts
        )
        if any(topic in self._settings.person_types for topic, _ in stale_parts):
            person_messages_df = self._journal.read(
                bounds.only(self._settings.person_types)
            )
            self._persons.replace(
                build_person_table(person_messages_df, self._masked), reason
            )

    def _rewrite_part(self, topic: str, name: str) -> None:
        """Rewrite a part from the journal, keeping only the messages that are still exported."""
        part_index_df = self.exported().where(
            (col("topic") == topic) & (col("part") == name)
        )
        positions = store(part_index_df.select(*POSITION_COLUMNS))
        bounds = plan_bounds(
            get_partition_offset_ranges(positions.frame), object_types=[topic]
        )
        candidates_df = prefilter_for_join(
            self._journal.read(bounds), positions.frame, POSITION_COLUMNS
        )
        messages_df = candidates_df.join(positions.frame, POSITION_COLUMNS, "semi")
        reloaded = store(
            deduplicate_messages(
                filter_valid_messages(
                    validate_messages(messages_df, None, [topic])
                ).drop("fullnames")
            )
        )
        if reloaded.rows != positions.rows:
            raise FileNotFoundError(
                f"The journal has lost {topic} messages of the part {name}"
            )
        self._write_part(reloaded.frame, topic, name)

    def _write_part(self, messages_df: DataFrame, topic: str, name: str) -> None:
        folder = self.folder.for_part("batch", name)
        self._writer.write_objects(topic, repair_messages(messages_df, topic), folder)
