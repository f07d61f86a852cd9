"""Test that skew-aware operators match native Spark and spread hot keys across partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, row_number, spark_partition_id, struct

from graphlake.operators import bloom
from graphlake.operators.frames import first_per_key
from graphlake.operators.joins import (
    EdgeTable,
    many_to_many_join,
    lookup_join,
    prefilter_for_join,
    shuffle_lookup_join,
)
from graphlake.operators.key_sets import KeySet
from graphlake.operators.ordering import OrderedGroups, top_n_per_group, with_position
from tests.comparing import assert_tables_equal, rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(frame):
    """Return a DataFrame in which 50% of the rows share a hot key and 10% have a null key."""
    keys = ["hot"] * 150 + [None] * 30 + [f"key{n % 40}" for n in range(120)]
    records = list(zip(keys, range(len(keys)), strict=True))
    random.Random(0).shuffle(records)
    return frame(records, "key string, n int")


def get_max_partition_fraction(df) -> float:
    partition_sizes = Counter(
        partition_id for (partition_id,) in rows(df.select(spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_native_join(skewed, frame, how):
    lookup_df = frame(
        [("hot", 1), ("hot", 2), ("key3", 3), ("other", 4), (None, 5)],
        "key string, v int",
    )
    assert_tables_equal(
        lookup_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, ["key"], how),
    )


def test_lookup_join_spreads_hot_key_across_partitions(skewed, frame):
    joined_df = lookup_join(skewed, frame([("hot", 1)], "key string, v int"), ["key"])
    assert get_max_partition_fraction(joined_df) < 0.5


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_shuffle_lookup_join_spreads_hot_key_without_broadcasting(
    spark, skewed, frame, how
):
    lookup_df = frame([("hot", 1), ("key3", 3), (None, 5)], "key string, v int")
    salted_df = shuffle_lookup_join(skewed, lookup_df, ["key"], how)
    assert_tables_equal(salted_df, skewed.join(lookup_df, ["key"], how))
    assert get_max_partition_fraction(salted_df) < 0.5
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    default_threshold_df = shuffle_lookup_join(skewed, lookup_df, ["key"], how)
    assert_tables_equal(default_threshold_df, salted_df)
    assert (
        "Broadcast"
        not in default_threshold_df._jdf.queryExecution().executedPlan().toString()
    )


def test_lookup_join_spreads_duplicate_rows_across_partitions(spark, frame):
    duplicates_df = spark.range(400, numPartitions=16).select(
        expr("IF(id < 0, '', 'hot') AS key")
    )
    joined_df = lookup_join(
        duplicates_df, frame([("hot", 1)], "key string, v int"), ["key"]
    )
    assert get_max_partition_fraction(joined_df) < 0.5


@pytest.mark.parametrize("rights", [1, 40])
def test_many_to_many_join_spreads_output_whichever_side_is_large(
    skewed, frame, rights
):
    other_df = frame(
        [("hot", m) for m in range(rights)] + [("key1", 0)], "key string, m int"
    )
    joined_df = many_to_many_join(other_df, skewed, ["key"])
    assert_tables_equal(joined_df, other_df.join(skewed, ["key"]))
    assert get_max_partition_fraction(joined_df) < 0.5


def test_edge_table_spreads_high_degree_node_across_partitions(skewed, frame):
    edges_df = skewed.toDF("src", "dst")
    frontier_df = frame([("hot",), ("key1",)], "src string")
    out_edges_df = EdgeTable(edges_df).leaving(frontier_df)
    assert_tables_equal(out_edges_df, frontier_df.join(edges_df, "src"))
    assert get_max_partition_fraction(out_edges_df) < 0.5


@pytest.mark.parametrize(
    "listed", [[], ["hot", "it's \\"], ["hot", "hot", "key1", "key2", None]]
)
def test_key_set_flags_and_filters_rows_for_any_set_size(skewed, frame, listed):
    key_set = KeySet(frame([(line,) for line in listed], "line string"))
    key_col = col("key")
    expected = [(k, n, k is not None and k in listed) for k, n in rows(skewed)]
    assert rows(key_set.flag(skewed, key_col, "found")) == expected
    assert rows(key_set.keep(skewed, key_col)) == [
        (k, n) for k, n, found in expected if found
    ]
    assert rows(key_set.remove(skewed, key_col)) == [
        (k, n) for k, n, found in expected if not found
    ]


def test_positions_are_contiguous_across_range_partitions(skewed):
    indexed_rows = rows(with_position(skewed, ["key", "n"]))
    assert [position for _, _, position in indexed_rows] == list(range(300))


def test_ordered_groups_match_native_window_functions(skewed):
    n = col("n")
    window = Window.partitionBy("key").orderBy("n")
    groups = (
        OrderedGroups.of(skewed, ["key"], ["n"])
        .with_previous()
        .with_earlier(before=(F.sum, n))
        .with_running(least=(F.min, -n))
    )
    expected_df = skewed.select(
        "*",
        lag(struct(n)).over(window).alias("previous"),
        F.sum(n)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("before"),
        F.min(-n).over(window).alias("least"),
    )
    assert_tables_equal(groups.rows, expected_df)
    assert (
        get_max_partition_fraction(groups.rows.where("key = 'hot' AND least <= 0"))
        < 0.8
    )


def test_top_n_per_group_and_first_per_key_match_row_number(skewed):
    ranked_df = skewed.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy("n"))
    )
    assert_tables_equal(
        top_n_per_group(skewed, ["key"], ["n"], 2), ranked_df.where("rank <= 2")
    )
    assert_tables_equal(
        first_per_key(skewed, ["key"], "n"), ranked_df.where("rank = 1").drop("rank")
    )


def test_salted_join_matches_int_and_bigint_keys(frame):
    fact_df = frame([(7,)] * 50, "key int")
    lookup_df = frame([(7, "seven")], "key bigint, name string")
    assert rows(lookup_join(fact_df, lookup_df, ["key"])) == [(7, "seven")] * 50


@pytest.mark.parametrize(
    ("max_pages", "most_strangers"), [(bloom.MAX_PAGES, 0.01), (1, 0.5)]
)
def test_prefilter_keeps_all_matches_and_bounds_false_positives(
    spark, monkeypatch, max_pages, most_strangers
):
    monkeypatch.setattr(bloom, "MAX_PAGES", max_pages)
    filtered_df = prefilter_for_join(
        spark.range(200_000), spark.range(0, 200_000, 10), ["id"]
    )
    counts = dict(rows(filtered_df.groupBy(expr("id % 10 = 0")).count()))
    assert counts[True] == 20_000
    assert counts[False] < most_strangers * 180_000
