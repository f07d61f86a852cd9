"""Distributed union-find over 64-bit node ids.

Each task runs union-find on its local links and emits one link per node. Across tasks, each node
then takes its minimum parent, paths are compressed by pointer jumping, and links that still connect
two trees carry over to the next round. No task needs to hold an entire component.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if

from graphlake.operators.frames import union_all
from graphlake.operators.joins import lookup_join
from graphlake.storage.scratch import store

LINK_SCHEMA = "node bigint, root bigint"


def union_links(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce local links to one per non-root ``node``, to its component's minimum (``root``)."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = nodes[parent] != nodes
    return pa.record_batch(
        {"node": nodes[has_parent], "root": nodes[parent[has_parent]]}
    )


def find_roots(links: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its component's minimum node (``root``), omitting the roots.

    ``links`` is the combined output of :func:`union_links` from any number of tasks.
    """
    roots_by_round = []
    while True:
        forest = store(links)
        min_parents_df = forest.frame.groupBy("node").agg(
            F.min("root").alias("root"),
            (F.min("root") < F.max("root")).alias("has_rival"),
        )
        parents = store(min_parents_df, rivals=count_if("has_rival"))
        pointers = parents.frame.select("node", "root")
        if not parents.metrics["rivals"]:
            forest.drop()
            return _compress_paths(union_all([*roots_by_round, pointers]))
        roots_by_round.append(roots := _compress_paths(pointers))
        root_pairs_df = with_roots(
            with_roots(forest.frame, roots, "root", "right"), roots, "node", "left"
        )
        links = root_pairs_df.where("left <> right").mapInArrow(
            _union_batches, LINK_SCHEMA
        )


def with_roots(
    df: DataFrame, roots: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    """Add ``root_col`` with the root of the node in ``node_col``, defaulting to the node itself."""
    joined_df = lookup_join(df, roots.toDF(node_col, root_col), [node_col], "left")
    return joined_df.withColumn(root_col, coalesce(root_col, node_col))


def _union_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield union_links(batch["left"].to_numpy(), batch["right"].to_numpy())


def _compress_paths(pointers: DataFrame) -> DataFrame:
    """Point every node directly at its root. Each pointer-jumping pass halves all path lengths."""
    previous = None
    while True:
        ancestors_df = with_roots(pointers, pointers, "root", "ancestor")
        current = store(ancestors_df, moved=count_if(col("ancestor") != col("root")))
        if previous:
            previous.drop()
        previous = current
        pointers = current.frame.selectExpr("node", "ancestor AS root")
        if not current.metrics["moved"]:
            return pointers
