"""Hamming distance similarity join on 64-bit fingerprints, using the pigeonring principle.

The bits are split into ``m`` segments arranged in a ring. If two fingerprints differ in at most
``d`` bits, there is a starting segment from which every chain of ``l`` consecutive segments differs
in at most ``l * d / m`` bits (Qin and Xiao, 2018). The longest chain with a zero budget is the
bucket key, and longer chains prune the bucket's candidates before the full distance is computed.

An oversized bucket is the same problem restricted to the bits that vary among its members. It is
split recursively with a ring over those bits, so buckets stay small and no link is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    col,
    collect_set,
    count,
    lit,
    posexplode,
    size,
)

from graphlake.llm.union_find import LINK_SCHEMA, union_links
from graphlake.operators.frames import union_all
from graphlake.operators.joins import lookup_join
from graphlake.storage.scratch import materialize, store

ALL_BITS = -1
MAX_BUCKET_SIZE = 256
_BUCKET_BATCH_SIZE = 1000
_BUCKET_COLUMNS = ["bits", "start", "key"]


@dataclass(frozen=True)
class PigeonringScheme:
    """Chains and bit budgets for one distance. Masks and fingerprints are signed, as in Spark."""

    max_distance: int

    @property
    def segments(self) -> int:
        """The minimum number of segments for which a chain of three must match exactly."""
        return 3 * self.max_distance + 1

    @property
    def budgets(self) -> list[int]:
        """The maximum number of differing bits for each chain length, starting at one."""
        lengths = range(1, self.segments + 1)
        return [length * self.max_distance // self.segments for length in lengths]

    def chains(self, bits: int) -> np.ndarray:
        """Return all chain masks for a ring over ``bits``, indexed by start segment and length."""
        bit_masks = [1 << bit for bit in range(64) if bits >> bit & 1]
        boundaries = [
            index * len(bit_masks) // self.segments
            for index in range(self.segments + 1)
        ]
        masks = [sum(bit_masks[start:stop]) for start, stop in pairwise(boundaries)]
        rotations = (masks[start:] + masks[:start] for start in range(self.segments))
        return np.array(
            [list(accumulate(rotation)) for rotation in rotations], np.uint64
        )

    def key_masks(self, bits: int) -> list[int]:
        """Return, for each start segment, the mask of bits that all bucket members share."""
        exact_masks = self.chains(bits)[:, self.budgets.count(0) - 1]
        return (exact_masks.view(np.int64) | ~bits).tolist()

    def link_members(self, buckets: pa.RecordBatch) -> pa.RecordBatch:
        """Return links connecting all fingerprints within ``max_distance`` in each bucket."""
        sizes = buckets["members"].value_lengths().to_numpy()
        members = buckets["members"].flatten().to_numpy()
        rings, ring_ids = np.unique(buckets["bits"].to_numpy(), return_inverse=True)
        chains = np.stack([self.chains(bits) for bits in rings.tolist()])
        chains = chains[ring_ids, buckets["start"].to_numpy()]
        bucket_ids = np.arange(len(sizes)).repeat(sizes)
        bucket_ends = sizes.cumsum().repeat(sizes)
        longer_chains = list(enumerate(self.budgets))[self.budgets.count(0) : -1]

        left_indices = np.arange(len(members))
        left = []
        right = []
        for offset in range(1, sizes.max()):
            candidates = left_indices = left_indices[
                left_indices + offset < bucket_ends[left_indices]
            ]
            differences = (members[left_indices] ^ members[left_indices + offset]).view(
                np.uint64
            )
            for length, budget in longer_chains:
                distances = np.bitwise_count(
                    differences & chains[bucket_ids[candidates], length]
                )
                candidates = candidates[distances <= budget]
                differences = differences[distances <= budget]
            matches = candidates[np.bitwise_count(differences) <= self.max_distance]
            left.append(members[matches])
            right.append(members[matches + offset])
        return union_links(np.concatenate(left), np.concatenate(right))


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return links connecting every pair of ``fingerprint`` values within ``max_distance`` bits.

    The fingerprints must be distinct and cheap to scan. The bucket size does not affect results.
    """
    scheme = PigeonringScheme(max_distance)

    def link_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BUCKET_BATCH_SIZE):
                yield scheme.link_members(batch.slice(start, _BUCKET_BATCH_SIZE))

    entries = union_all(_split_into_buckets(fingerprints, scheme, max_bucket_size))
    buckets = entries.groupBy(*_BUCKET_COLUMNS).agg(
        collect_set("fingerprint").alias("members")
    )
    return buckets.where(size("members") > 1).mapInArrow(link_buckets, LINK_SCHEMA)


def _split_into_buckets(
    fingerprints: DataFrame, scheme: PigeonringScheme, max_bucket_size: int
) -> Iterator[DataFrame]:
    """Assign fingerprints to buckets, yielding one DataFrame per level of splitting."""

    @arrow_udf("array<bigint>")
    def key_masks(rings: pa.Array) -> pa.Array:
        return pa.array(map(scheme.key_masks, rings.to_pylist()), pa.list_(pa.int64()))

    members = fingerprints.select("fingerprint").withColumns(
        {
            "bits": lit(ALL_BITS).cast("bigint"),
            "masks": lit(scheme.key_masks(ALL_BITS)).cast("array<bigint>"),
        }
    )
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    while True:
        entries = members.select(
            "*", posexplode("masks").alias("start", "mask")
        ).selectExpr("bits", "start", "fingerprint & mask AS key", "fingerprint")
        oversized_buckets = store(
            entries.groupBy(*_BUCKET_COLUMNS)
            .agg(varying_bits.alias("varying"), count("*").alias("n"))
            .where(
                (col("n") > max_bucket_size)
                & (bit_count("varying") > scheme.max_distance)
            )
        )
        if not oversized_buckets.rows:
            yield entries
            return
        yield lookup_join(entries, oversized_buckets.frame, _BUCKET_COLUMNS, "anti")
        entries_to_split = lookup_join(
            entries, oversized_buckets.frame, _BUCKET_COLUMNS
        )
        members = entries_to_split.selectExpr(
            "fingerprint", "varying AS bits"
        ).distinct()
        members = materialize(members.withColumn("masks", key_masks("bits")))
