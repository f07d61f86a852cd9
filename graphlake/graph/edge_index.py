"""Edges sorted by source, so that a traversal scans only the ranges covering its frontier."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring

from graphlake.functions.ids import node_hash, node_kind
from graphlake.operators.joins import EdgeTable
from graphlake.storage.scratch import materialize


class EdgeIndex(EdgeTable):
    """Deduplicated edges between node ids, stored in files range-partitioned by kind and hash."""

    def __init__(self, edges: DataFrame):
        partitioned_edges = edges.select("src", "dst").repartitionByRange("src", "dst")
        super().__init__(
            materialize(partitioned_edges.distinct().sortWithinPartitions("src"))
        )

    def near(self, frontier: DataFrame) -> DataFrame:
        """Return the edges in the ``src`` ranges covering the frontier; the scan skips the rest.

        One min/max range is collected per kind and first hex digit. A frontier within commit
        history therefore reads no directory entries, and a small frontier reads only a few pages.
        """
        buckets = frontier.groupBy(node_kind("src"), substring(node_hash("src"), 1, 1))
        ranges = buckets.agg(
            F.min("src").alias("first"), F.max("src").alias("last")
        ).collect()
        predicates = (
            col("src").between(bounds.first, bounds.last) for bounds in ranges
        )
        return self.rows.where(reduce(or_, predicates, lit(False)))
