"""Crawl outcome metrics and change detection between origin visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    sequence,
    when,
)

from graphlake.functions.dates import seconds_between, utc_date
from graphlake.functions.text import url_host
from graphlake.graph.heads import full_visits
from graphlake.operators.diff import diff_versions
from graphlake.operators.joins import many_to_many_join
from graphlake.operators.ordering import OrderedGroups
from graphlake.sources.tables import Archive
from graphlake.storage.scratch import materialize


def build_visit_sequences(visit_statuses: DataFrame) -> OrderedGroups:
    """Order each origin's full visits and add the prior date, visit and snapshot as ``previous``."""
    visits = full_visits(visit_statuses).distinct()
    return OrderedGroups.of(visits, ["origin"], ["date", "visit"]).with_previous(
        "snapshot"
    )


def compute_snapshot_periods(visit_statuses: DataFrame) -> DataFrame:
    """Collapse an origin's consecutive full visits with the same snapshot into validity periods."""
    is_period_start = expr("int(NOT snapshot <=> previous.snapshot)")
    visits = (
        build_visit_sequences(visit_statuses)
        .with_earlier(earlier_starts=(F.sum, is_period_start))
        .rows
    )
    prior_period_count = coalesce("earlier_starts", lit(0))
    # Also assign a period's first visit to the previous period, where it supplies valid_to.
    periods = visits.withColumn(
        "own_period", prior_period_count + is_period_start
    ).withColumn(
        "period_no",
        explode(sequence(greatest(prior_period_count, lit(1)), "own_period")),
    )
    own_period_filter = "FILTER (WHERE period_no = own_period)"
    return periods.groupBy("origin", "period_no").agg(
        expr(f"any_value(snapshot) {own_period_filter} AS snapshot"),
        expr(f"min(date) {own_period_filter} AS valid_from"),
        expr("min(date) FILTER (WHERE period_no < own_period) AS valid_to"),
        expr(f"max(date) {own_period_filter} AS last_seen"),
        expr(f"count(*) {own_period_filter} AS sighting_count"),
    )


def detect_branch_changes(archive: Archive) -> DataFrame:
    """Return branches created, moved or deleted between an origin's consecutive full visits.

    Each distinct snapshot pair is diffed only once, even if several origins share it.
    """
    transitions = materialize(
        build_visit_sequences(archive.visit_statuses)
        .rows.where("snapshot <> previous.snapshot")
        .selectExpr(
            "origin", "visit", "date", "previous.snapshot AS old", "snapshot AS new"
        )
    )
    branches = archive.snapshot_branches.selectExpr(
        "snapshot_id AS version", "name", "struct(target, target_type) AS item"
    )
    branch_diffs = materialize(diff_versions(transitions, branches))
    return many_to_many_join(transitions, branch_diffs, ["old", "new"]).selectExpr(
        "origin",
        "visit",
        "date",
        "name",
        "CASE WHEN old_item IS NULL THEN 'created' WHEN new_item IS NULL THEN 'deleted'"
        " ELSE 'moved' END AS change",
        "old_item.target AS old_target",
        "new_item.target AS new_target",
    )


def aggregate_outcomes_by_host(visit_statuses: DataFrame) -> DataFrame:
    """Aggregate crawl coverage and reliability metrics by host and visit start year."""
    visits = visit_statuses.groupBy("origin", "visit").agg(
        F.min("date").alias("started"),
        F.max("date").alias("ended"),
        max_by("status", "date").alias("outcome"),
    )
    outcome = col("outcome")
    full_visit_seconds = when(outcome == "full", seconds_between("started", "ended"))
    host = url_host("origin").alias("host")
    year = F.year(utc_date("started")).alias("year")
    return visits.groupBy(host, year).agg(
        count("*").alias("visit_count"),
        count_distinct("origin").alias("origin_count"),
        count_if(outcome == "full").alias("full_count"),
        count_if(outcome.isin("failed", "not_found")).alias("failed_count"),
        count_if(outcome.isin("created", "ongoing")).alias("open_count"),
        avg(full_visit_seconds).alias("mean_full_seconds"),
    )
