"""Heavy-hitter (frequent value) detection with Misra-Gries summaries."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc


def find_heavy_hitter_candidates(df: DataFrame, counters: int) -> DataFrame:
    """Return up to ``counters`` values of a single-column DataFrame, including all heavy hitters.

    A heavy hitter occurs in more than ``1 / (counters + 1)`` of the rows. Each task builds a
    summary with at most ``counters`` entries. Summing the summaries and keeping the largest counts
    gives a global summary with the same guarantee (Agarwal et al., 2012).
    """
    ((column_name, data_type),) = df.dtypes

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = Counter()
        for batch in batches:
            summary.update(batch[0].to_pylist())
            summary = _prune_summary(summary, counters)
        if summary:
            candidates = pa.array(summary.keys(), batch[0].type)
            yield pa.record_batch(
                {"value": candidates, "weight": list(summary.values())}
            )

    summaries = df.mapInArrow(summarise_partition, f"value {data_type}, weight bigint")
    merged = summaries.groupBy("value").agg(F.sum("weight").alias("weight"))
    return (
        merged.orderBy(desc("weight"), "value")
        .limit(counters)
        .select("value")
        .toDF(column_name)
    )


def _prune_summary(summary: Counter, counters: int) -> Counter:
    """Decrement all counts equally until at most ``counters`` remain positive, and drop the rest."""
    if len(summary) <= counters:
        return summary
    threshold = np.sort(np.fromiter(summary.values(), np.int64))[-counters - 1].item()
    return Counter(
        {
            value: count - threshold
            for value, count in summary.items()
            if count > threshold
        }
    )
