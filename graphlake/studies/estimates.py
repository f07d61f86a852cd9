"""Approximate aggregations using mergeable sketches, where exact results need a full shuffle."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    month,
    percentile_approx,
    spark_partition_id,
    trunc,
    unhex,
    xxhash64,
    year,
)

from graphlake.functions.binary import to_hex
from graphlake.functions.dates import utc_date
from graphlake.graph.links import build_graph_rows, build_edges
from graphlake.model import KINDS
from graphlake.operators.frames import create_local_df
from graphlake.operators.key_sets import KeySet
from graphlake.sources.tables import Archive
from graphlake.storage.scratch import store
from graphlake.studies.commits import DATASET_END, filter_valid_revisions

# 2^15 HyperLogLog buckets give a standard error of about 0.6 %.
LOG_BUCKETS = 15
# Partial sketches are first merged in this many salt buckets, so no single task merges them all.
MERGE_SALT_BUCKETS = 256
# A frequent-items sketch's count error is at most this factor times total rows / tracked items.
FREQUENCY_ERROR = 3.5
MAX_ITEMS_TRACKED_FACTOR = 40_000
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
PERMILLES = (100, 250, 500, 900, 990, 999)


def estimate_graph_size(archive: Archive) -> DataFrame:
    """Estimate distinct counts per node kind, of all ``nodes`` and of ``labels`` in one scan."""
    values = build_graph_rows(archive).selectExpr(
        "stack(3, src_kind, src, dst_kind, dst, 'labels', IF(dst IS NULL, NULL, string(name)))"
        " AS (item, value)"
    )
    sketches = _build_hll_sketches(values.where("value <> ''"), "item", "value")
    zero_counts = [(item, 0) for item in (*KINDS, "labels")]
    estimates = create_local_df(
        archive.spark, zero_counts, "item string, estimate bigint"
    ).union(sketches.select("item", hll_sketch_estimate("sketch")))
    # Node kinds are disjoint, so their estimates can be summed.
    rollup_key = expr(
        "explode(IF(item = 'labels', array(item), array(item, 'nodes'))) AS item"
    )
    grouped = estimates.select(rollup_key, "estimate").groupBy("item")
    return grouped.agg(F.sum("estimate").alias("estimate"))


def estimate_top_names(
    entries: DataFrame,
    count: int = 100,
    max_items_tracked: int = MAX_ITEMS_TRACKED_FACTOR,
) -> DataFrame:
    """Estimate the top entry names by number of distinct targets.

    A name's row count is an upper bound on its distinct targets. A frequent-items sketch selects
    the names with the most rows, and targets are estimated for those first, then for any other name
    whose row count exceeds the resulting top-N threshold. Exact row counts are used only when the
    distribution is so uniform that the sketch may have missed a candidate.
    """
    entries = entries.select("name", "target")

    def estimate_target_counts(names: DataFrame) -> DataFrame:
        matching_entries = KeySet(names.select("name")).keep(entries, col("name"))
        hashed = matching_entries.withColumn("target", xxhash64("target"))
        sketches = _build_hll_sketches(hashed, "name", "target")
        return sketches.select(
            "name", hll_sketch_estimate("sketch").alias("target_estimate")
        )

    def select_top(estimates: DataFrame) -> DataFrame:
        return estimates.orderBy(desc("target_estimate"), "name").limit(count)

    frequent = _estimate_frequent_items(
        entries.select(F.hex("name")), max_items_tracked, max_items_tracked
    )
    frequent = store(frequent.withColumn("name", unhex("item")), total=F.max("total"))
    # Keep the margin small: Spark falls back to sort-based aggregation above 128 sketches per task.
    initial_candidates = frequent.frame.orderBy(desc("count"), "name").limit(
        count + count // 4
    )
    initial_top = store(
        select_top(estimate_target_counts(initial_candidates)),
        last=F.min("target_estimate"),
    )

    threshold = initial_top.metrics["last"] if initial_top.rows == count else 0
    error_bound = (
        (frequent.metrics["total"] or 0) * FREQUENCY_ERROR // max_items_tracked
    )
    if frequent.rows and error_bound <= threshold:
        extra_candidates = frequent.frame.where(col("count") > threshold)
    else:
        extra_candidates = (
            entries.groupBy("name").count().where(col("count") > threshold)
        )
    extra_candidates = store(extra_candidates.join(initial_candidates, "name", "anti"))
    top_names = (
        select_top(
            initial_top.frame.union(estimate_target_counts(extra_candidates.frame))
        )
        if extra_candidates.rows
        else initial_top.frame
    )
    return top_names.select(to_hex("name").alias("name_hex"), "target_estimate")


def estimate_length_quantiles(
    contents: DataFrame, permilles: Sequence[int] = PERMILLES
) -> DataFrame:
    """Estimate length quantiles of the deduplicated contents, per status."""
    fractions = [permille / 1000 for permille in permilles]
    stats_by_status = (
        contents.select("sha1_git", "status", "length")
        .distinct()
        .groupBy("status")
        .agg(
            F.count("*").alias("content_count"),
            percentile_approx("length", fractions, QUANTILE_ACCURACY).alias("length"),
        )
    )
    quantile_pairs = inline(
        arrays_zip(lit(list(permilles)).alias("permille"), "length")
    )
    quantiles = stats_by_status.select("status", "content_count", quantile_pairs)
    return quantiles.select("status", "permille", "content_count", "length")


def estimate_active_authors(
    revisions: DataFrame, end: datetime = DATASET_END
) -> DataFrame:
    """Estimate monthly, trailing 12-month and cumulative distinct author counts."""
    commits = filter_valid_revisions(revisions, end).withColumn(
        "month", trunc(utc_date("date"), "month")
    )
    # One row per calendar month since 1970, so this unpartitioned window is small at any scale.
    month_window = Window.orderBy(year("month") * 12 + month("month"))

    def estimate_authors_since(start_offset: int) -> Column:
        merged = hll_union_agg("sketch").over(
            month_window.rangeBetween(start_offset, Window.currentRow)
        )
        return hll_sketch_estimate(merged)

    return _build_hll_sketches(commits, "month", "author").select(
        "month",
        hll_sketch_estimate("sketch").alias("month_authors"),
        estimate_authors_since(-11).alias("year_authors"),
        estimate_authors_since(Window.unboundedPreceding).alias("total_authors"),
    )


def estimate_most_linked_nodes(archive: Archive, share: float = 0.001) -> DataFrame:
    """Find the heavy hitters: all nodes whose in-degree exceeds ``share`` of the total edge count.

    No node below half of ``share`` is returned. The frequent-items sketch is sized so that its
    error is under a quarter of ``share``, and the threshold is set at three quarters.
    """
    frequent = _estimate_frequent_items(
        build_edges(archive).select("dst"), int(16 / share), int(2 / share)
    )
    heavy_hitters = frequent.where(col("count") > 0.75 * share * col("total"))
    return heavy_hitters.selectExpr("item AS node_id", "count AS edge_estimate")


def _estimate_frequent_items(
    values: DataFrame, max_items_tracked: int, k: int
) -> DataFrame:
    """Return each top-k string ``item``, an upper bound on its ``count``, and the row ``total``."""
    # Group by a constant key so that empty input yields no sketch rather than an unreadable one.
    sketches = _aggregate_salted_sketches(
        values.toDF("value").withColumn("all", lit(True)),
        key="all",
        build=[
            f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch",
            "count(*) AS total",
        ],
        merge=[
            f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch",
            "sum(total) AS total",
        ],
    )
    return sketches.selectExpr("total", f"inline(approx_top_k_estimate(sketch, {k}))")


def _build_hll_sketches(df: DataFrame, key: str, value_col: str) -> DataFrame:
    sketch_expr = f"hll_sketch_agg({value_col}, {LOG_BUCKETS}) AS sketch"
    return _aggregate_salted_sketches(
        df, key, [sketch_expr], ["hll_union_agg(sketch) AS sketch"]
    )


def _aggregate_salted_sketches(
    df: DataFrame, key: str, build: list[str], merge: list[str]
) -> DataFrame:
    salted = df.withColumn("lane", spark_partition_id() % MERGE_SALT_BUCKETS)
    partial_sketches = salted.groupBy(key, "lane").agg(*map(expr, build))
    return partial_sketches.groupBy(key).agg(*map(expr, merge))
