"""k-means from initial cluster assignments, which Spark's built-in estimator does not support."""

import json
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    count,
    expr,
    posexplode,
    var_pop,
)

from graphlake.storage.scratch import materialize


def refine_clusters(points: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Refine the ``cluster`` of each ``point`` (an array of doubles) using Lloyd's algorithm.

    The sum of squared distances never increases, and iteration stops once its relative decrease
    falls below ``tolerance``. Only the centroids are collected to the driver.
    """
    points_df = assigned_df = materialize(points)
    previous_cost = float("inf")
    while True:
        centroids, cost = _compute_centroids_and_cost(assigned_df)
        if not centroids or cost >= previous_cost * (1 - tolerance):
            return assigned_df
        previous_cost = cost
        distances = expr(
            f"transform(from_json('{json.dumps(centroids)}', 'array<array<double>>'), centre ->"
            " aggregate(zip_with(point, centre, (a, b) -> (a - b) * (a - b)), 0D, (s, d) -> s + d))"
        )
        nearest_cluster = (
            array_position(distances, array_min(distances)).cast("int") - 1
        )
        assigned_df = points_df.withColumn("cluster", nearest_cluster)


def _compute_centroids_and_cost(
    assigned_df: DataFrame,
) -> tuple[list[list[float]], float]:
    axis_stats = (
        assigned_df.select("cluster", posexplode("point").alias("axis", "x"))
        .groupBy("cluster", "axis")
        .agg(avg("x"), var_pop("x") * count("*"))
        .collect()
    )
    centroids, cost = defaultdict(list), 0.0
    for cluster, _, mean, sum_of_squares in sorted(axis_stats):
        centroids[cluster].append(mean)
        cost += sum_of_squares
    return list(centroids.values()), cost
