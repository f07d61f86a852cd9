"""Incremental materialized views of the journal, independent of batching and message order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    struct,
    when,
)

from graphlake.functions.dates import SECONDS_PER_DAY, seconds_between, utc_date
from graphlake.functions.ids import node_kind, origin_node_id
from graphlake.journal.persons import PERSON_TYPES, extract_person_mentions
from graphlake.journal.rows import EDGE_SOURCE_TYPES, referenced_node_ids
from graphlake.journal.screening import (
    filter_valid_messages,
    extract_objects,
    validate_messages,
)
from graphlake.operators.key_sets import KeySet
from graphlake.storage.output import OutputFolder
from graphlake.storage.scratch import store
from graphlake.streaming.job import StreamJob, compute_mask_fingerprint
from graphlake.streaming.state import INITIAL_LOAD_BATCH_ID, LOOKUP_BUCKETS, KeyedTable

VISIT_STATUS_TYPE = "origin_visit_status"
FINAL_STATUSES = ("full", "partial", "failed", "not_found")
LATE_AFTER_SECONDS = SECONDS_PER_DAY


class StreamView(StreamJob):
    """A streaming job that maintains a single materialized table."""

    table: KeyedTable

    def current(self) -> DataFrame:
        """Return the view as of the latest committed batch."""
        return self.table.read()

    def _hold_to(self, masked: DataFrame | None) -> None:
        """Raise if the mask list changed since the first run. For views without row-level lineage."""
        mask_metadata = {"fingerprint": compute_mask_fingerprint(masked)}
        if self.folder.once("mask_list", lambda: mask_metadata) != mask_metadata:
            raise ValueError(
                f"The mask list has changed; build {self.folder.root} anew elsewhere"
            )


class LatestVisitStatus(StreamView):
    """The latest visit status of each unmasked origin, bootstrapped from a dataset.

    Date ties are broken by preferring the higher visit number, then the dataset row, then the
    earliest message. Origins that are masked later are also filtered out at read time.
    """

    object_types = (VISIT_STATUS_TYPE,)

    def __init__(
        self, folder: OutputFolder, visit_statuses: DataFrame, masked: DataFrame
    ):
        super().__init__(folder)
        self.masked = masked
        self._taken_down = KeySet(masked)
        self.table = KeyedTable(folder, "latest_status", ["origin"], {"latest": F.max})
        if not self.table.has(INITIAL_LOAD_BATCH_ID):
            unmasked = self._taken_down.remove(visit_statuses, origin_node_id("origin"))
            self.table.merge(
                self._candidates(unmasked, "array(1L)"), INITIAL_LOAD_BATCH_ID
            )

    def process(self, messages: DataFrame, batch_id: int) -> None:
        statuses = extract_objects(
            validate_messages(messages, self.masked, self.object_types),
            VISIT_STATUS_TYPE,
        )
        precedence = "array(0L, -partition_id, -log_offset)"
        self.table.merge(self._candidates(statuses, precedence), batch_id)

    def current(self) -> DataFrame:
        unmasked = self._taken_down.remove(self.table.read(), origin_node_id("origin"))
        latest = unmasked.select("origin", "latest.*")
        return latest.select("origin", "visit", "date", "status", "snapshot")

    @staticmethod
    def _candidates(statuses: DataFrame, precedence: str) -> DataFrame:
        sortable_status_expr = f"struct(date, visit, {precedence} AS precedence, status, snapshot) AS latest"
        return statuses.selectExpr("origin", sortable_status_expr)


class PersonTable(StreamView):
    """The person table with each name's first-logged time. Requires a folder for sensitive data."""

    object_types = PERSON_TYPES

    def __init__(self, sensitive_folder: OutputFolder, masked: DataFrame | None):
        super().__init__(sensitive_folder)
        self._hold_to(masked)
        self.masked = masked
        keys = ["sha256_fullname", "fullname"]
        self.table = KeyedTable(
            sensitive_folder, "person", keys, {"first_logged_at": F.min}
        )

    def process(self, messages: DataFrame, batch_id: int) -> None:
        mentions = extract_person_mentions(
            validate_messages(messages, self.masked, self.object_types)
        )
        self.table.merge(
            mentions.withColumnRenamed("logged_at", "first_logged_at"), batch_id
        )


class VisitCompletion(StreamView):
    """Each visit's start time and earliest final status.

    A final status that arrives out of order is buffered in the table until the start event arrives.
    """

    object_types = ("origin_visit", VISIT_STATUS_TYPE)

    def __init__(self, folder: OutputFolder):
        super().__init__(folder)
        merges = {"started_at": F.min, "ending": F.min}
        self.table = KeyedTable(folder, "visits", ["origin", "visit"], merges)

    def process(self, messages: DataFrame, batch_id: int) -> None:
        visit = col("origin_visit")
        status = col(VISIT_STATUS_TYPE)
        end_event = struct(
            status["date"].alias("ended_at"), status["status"].alias("outcome")
        )
        events = (
            filter_valid_messages(
                validate_messages(messages, object_types=self.object_types)
            )
            .where(visit.isNotNull() | status["status"].isin(*FINAL_STATUSES))
            .select(
                *(
                    coalesce(visit[key], status[key]).alias(key)
                    for key in ("origin", "visit")
                ),
                visit["date"].alias("started_at"),
                when(status.isNotNull(), end_event).alias("ending"),
            )
        )
        self.table.merge(events, batch_id)

    def current(self) -> DataFrame:
        started_visits = self.table.read().where("started_at IS NOT NULL")
        return started_visits.select("origin", "visit", "started_at", "ending.*")


class DailyVisitOutcomes(StreamView):
    """Counts of distinct visits, messages and late messages by status and event date (UTC)."""

    object_types = (VISIT_STATUS_TYPE,)

    def __init__(self, folder: OutputFolder, buckets: int = LOOKUP_BUCKETS):
        super().__init__(folder)
        merges = dict.fromkeys(("visit_count", "message_count", "late_count"), F.sum)
        self.table = KeyedTable(folder, "daily_outcomes", ["day", "status"], merges)
        keys = ["day", "status", "origin", "visit"]
        self._counted = KeyedTable(folder, "counted_visits", keys, buckets=buckets)

    def process(self, messages: DataFrame, batch_id: int) -> None:
        statuses = extract_objects(
            validate_messages(messages, object_types=self.object_types),
            VISIT_STATUS_TYPE,
        )
        is_late = seconds_between("date", "logged_at") > LATE_AFTER_SECONDS
        visits = store(
            statuses.groupBy(
                utc_date("date").alias("day"), "status", "origin", "visit"
            ).agg(
                count("*").alias("message_count"), count_if(is_late).alias("late_count")
            )
        )
        new_visits = self._counted.add_unseen(visits.frame, batch_id)
        increments = visits.frame.selectExpr(
            "day", "status", "0L AS visit_count", "message_count", "late_count"
        ).union(new_visits.selectExpr("day", "status", "1L", "0L", "0L"))
        self.table.merge(increments, batch_id)
        visits.drop()


class EdgeTypeCounts(StreamView):
    """Counts of distinct edges and distinct source nodes by source kind and destination kind."""

    object_types = EDGE_SOURCE_TYPES

    def __init__(
        self,
        folder: OutputFolder,
        masked: DataFrame | None,
        buckets: int = LOOKUP_BUCKETS,
    ):
        super().__init__(folder)
        self._hold_to(masked)
        self.masked = masked
        merges = dict.fromkeys(("pair_count", "source_count"), F.sum)
        self.table = KeyedTable(folder, "edge_counts", ["src_kind", "dst_kind"], merges)
        keys = ["src", "dst_kind", "dst"]
        self._counted = KeyedTable(folder, "counted_edges", keys, buckets=buckets)

    def process(self, messages: DataFrame, batch_id: int) -> None:
        valid_messages = filter_valid_messages(
            validate_messages(messages, self.masked, self.object_types)
        )
        edges = valid_messages.select(
            col("owner").alias("src"), explode(referenced_node_ids()).alias("dst")
        )
        # An empty dst is a sentinel that counts each source once per destination kind.
        dedup_keys = edges.withColumn("dst_kind", node_kind("dst")).selectExpr(
            "src", "dst_kind", "explode(array(dst, '')) AS dst"
        )
        increments = self._counted.add_unseen(dedup_keys, batch_id).select(
            node_kind("src").alias("src_kind"),
            "dst_kind",
            expr("bigint(dst <> '') AS pair_count"),
            expr("bigint(dst = '') AS source_count"),
        )
        self.table.merge(increments, batch_id)
