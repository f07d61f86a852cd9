"""MinHash LSH banding over character shingles, with exact Jaccard verification per bucket."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, count_if

from graphlake.llm.batches import (
    rebatch_by_bytes,
    build_list_array,
    lengths_to_offsets,
    mix_bits,
    iter_ngram_hashes,
)
from graphlake.llm.union_find import LINK_SCHEMA, union_links
from graphlake.operators.joins import lookup_join
from graphlake.storage.scratch import materialize

# Large buckets are compared in tiles (pairs of blocks of this size). Does not affect results.
BLOCK_LINES = 128
# Sized so that a batch's hashes stay in the CPU cache across all permutations.
_SIGNATURE_BLOCK_BYTES = 96 << 10
_BUNDLE_CHARACTERS = 16_000
_EDGE_BATCH_SIZE = 100_000
_KEYS_PER_SLICE = 2_000_000
_BAND_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TILE_KEY = ["bucket", "low_block", "high_block"]


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate line detection.

    Lines are lowercased and their whitespace is collapsed. A line shorter than ``shingle_length``
    counts as a single shingle. With the defaults, a pair at the threshold shares a bucket with
    probability 0.9993, and a pair at 0.85 with probability 0.99999.
    """

    shingle_length: int = 7
    threshold: float = 0.8
    bands: int = 24
    rows_per_band: int = 6

    def buckets(self, lines: list[str]) -> np.ndarray:
        """Return a hash of each band of each line's MinHash signature."""
        text, is_shingle, offsets = self._laid_out(lines)
        *_, hashes = iter_ngram_hashes(text, self.shingle_length)
        hashes = mix_bits(hashes[is_shingle])
        starts = offsets[:-1]

        factors = (
            mix_bits(np.arange(1, self.bands * self.rows_per_band + 1, dtype=np.uint32))
            | 1
        )
        signatures = np.empty((len(factors), len(lines)), np.uint32)
        permuted = hashes.copy()
        for factor, min_hashes in zip(factors, signatures, strict=True):
            np.minimum.reduceat(
                np.multiply(hashes, factor, out=permuted), starts, out=min_hashes
            )
        keys = np.arange(self.bands, dtype=np.uint64)[:, None]
        for row in signatures.reshape(self.rows_per_band, self.bands, -1):
            keys = keys * _BAND_HASH_MULTIPLIER + row
        return keys.view(np.int64).T

    def shingle_sets(self, lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's distinct shingle ids as one flat array, plus per-line offsets.

        Shingles are dictionary-encoded rather than hashed, so their ids never collide.
        """
        text, is_shingle, offsets = self._laid_out(lines)
        line_prefixes = np.arange(len(lines) + 1) << 32
        packed = line_prefixes[:-1].repeat(np.diff(offsets))
        packed |= _encode_shingles(text, self.shingle_length)[is_shingle]
        packed.sort()
        distinct = packed[np.append(True, packed[1:] != packed[:-1])]
        return distinct & 0xFFFFFFFF, distinct.searchsorted(line_prefixes)

    def _laid_out(self, lines: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
        """Return the concatenated lines, a mask of within-line windows and shingle offsets."""
        width = self.shingle_length
        padded = [_normalize_whitespace(line).ljust(width) for line in lines]
        offsets = lengths_to_offsets(map(len, padded))
        is_shingle = np.ones(offsets[-1] - width + 1, bool)
        is_shingle[offsets[1:-1, None] - np.arange(1, width)] = False
        return (
            "".join(padded),
            is_shingle,
            offsets - np.arange(len(offsets)) * (width - 1),
        )


def compute_band_keys(lines: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return the ``line_id`` of each ``line`` with its LSH ``buckets``, one per band."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "line", _SIGNATURE_BLOCK_BYTES):
            keys = config.buckets(batch["line"].to_pylist())
            buckets = build_list_array(
                np.arange(0, keys.size + 1, config.bands), keys.ravel()
            )
            yield pa.record_batch({"line_id": batch["line_id"], "buckets": buckets})

    return lines.select("line_id", "line").mapInArrow(
        hash_batches, "line_id bigint, buckets array<bigint>"
    )


def find_colliding_buckets(keys: DataFrame, key_count: int) -> DataFrame:
    """Return each ``bucket`` that occurs more than once in the :func:`compute_band_keys` output.

    ``key_count`` is the total number of keys. Keys far outnumber lines, so they are
    range-partitioned into slices and shuffled as sorted arrays. Each batch emits a key at most
    twice, which limits skew from hot keys.
    """
    num_slices = key_count // _KEYS_PER_SLICE + 1

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_keys = np.sort(batch["buckets"].flatten().to_numpy())
            sorted_keys = np.append(
                sorted_keys[:2], sorted_keys[2:][sorted_keys[2:] != sorted_keys[:-2]]
            )
            slice_ids, sizes = np.unique(
                (sorted_keys >> 32) * num_slices >> 32, return_counts=True
            )
            key_slices = build_list_array(lengths_to_offsets(sizes), sorted_keys)
            yield pa.record_batch({"slice": slice_ids, "keys": key_slices})

    def find_duplicate_keys(key_slices: pa.Table) -> pa.Table:
        sorted_keys = np.sort(pc.list_flatten(key_slices["keys"]).to_numpy())
        return pa.table(
            {"bucket": pc.unique(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])}
        )

    key_slices = keys.select("buckets").mapInArrow(
        partition_keys, "slice bigint, keys array<bigint>"
    )
    return key_slices.groupBy("slice").applyInArrow(
        find_duplicate_keys, "bucket bigint"
    )


def find_verified_links(
    members: DataFrame, lines: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return links between components where a probe is similar to another line in its bucket.

    ``members`` has ``bucket``, ``line_id``, the current component ``root`` and a ``probes`` flag.
    Candidate pairs are never materialized as rows: each task compares the lines of a tile and links
    only those it has not already connected, so it emits fewer links than lines.
    """

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rebatched = rebatch_by_bytes(batches, "line", _SIGNATURE_BLOCK_BYTES)
        rows = (row for batch in rebatched for row in batch.to_pylist())
        links = []
        for tile_batch in _batch_block_pairs(rows):
            links += _find_links_in_batch(tile_batch, config)
            if len(links) >= _EDGE_BATCH_SIZE:
                yield union_links(*np.array(links).T)
                links = []
        if links:
            yield union_links(*np.array(links).T)

    tiles = lookup_join(
        materialize(_build_block_pairs(members)),
        lines.select("line_id", "line"),
        ["line_id"],
    )
    return (
        tiles.repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(verify_candidates, LINK_SCHEMA)
    )


def _normalize_whitespace(line: str) -> str:
    """Collapse whitespace and lowercase. Most lines are single-spaced and skip the costly split."""
    if any(map(line.__contains__, ("  ", "\t", "\v", "\f", "\r"))):
        line = b" ".join(line.encode().split()).decode()
    return line.strip(" ").lower()


def _encode_shingles(text: str, width: int) -> np.ndarray:
    """Dictionary-encode all windows of ``width`` characters as zero-based ids.

    Each window is packed into one integer, with one digit per character. When another digit would
    overflow 64 bits, the prefixes packed so far are replaced by their dictionary ids.
    """

    def dictionary_encode(values: np.ndarray) -> np.ndarray:
        return pa.array(values).dictionary_encode().indices.to_numpy()

    digits = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    base = digits.max().item() + 1
    windows, bound = digits, base
    for offset in range(1, width):
        if bound * base > 1 << 63:
            windows, bound = dictionary_encode(windows).astype(np.int64), len(windows)
        windows = windows[:-1] * base + digits[offset:]
        bound = bound * base
    return dictionary_encode(windows)


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Hash each bucket into blocks, probes first, and pair each probe block with every block."""
    members = materialize(members)
    block_counts = members.groupBy("bucket").agg(
        ceil(count("*") / BLOCK_LINES).alias("blocks"),
        ceil(count_if("probes") / BLOCK_LINES).alias("probe_blocks"),
    )
    large_buckets = materialize(block_counts.where("blocks > 1"))
    return (
        lookup_join(members, large_buckets, ["bucket"], "left")
        .fillna(1, ["blocks", "probe_blocks"])
        .selectExpr(
            *members.columns,
            "pmod(xxhash64(line_id), IF(probes, probe_blocks, blocks)) AS block",
            "explode(sequence(0L, IF(probes, blocks, probe_blocks) - 1)) AS partner",
        )
        .selectExpr(
            *members.columns,
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
        )
    )


def _batch_block_pairs(rows: Iterable[dict]) -> Iterator[list[list[dict]]]:
    """Group rows into tiles, probes first, and batch small tiles to shingle them in one pass."""
    batch, num_chars = [], 0
    for _, members in groupby(rows, itemgetter(*_TILE_KEY)):
        batch.append(sorted(members, key=itemgetter("probes"), reverse=True))
        num_chars += sum(len(member["line"]) for member in batch[-1])
        if num_chars >= _BUNDLE_CHARACTERS:
            yield batch
            batch, num_chars = [], 0
    if batch:
        yield batch


def _find_links_in_batch(
    tiles: list[list[dict]], config: MinHashConfig
) -> Iterator[tuple[int, int]]:
    """Yield links by exact Jaccard similarity of each probe to all later lines in its tile."""
    members = [member for tile in tiles for member in tile]
    tile_ends = lengths_to_offsets(map(len, tiles))[1:].repeat(list(map(len, tiles)))
    shingles, offsets = config.shingle_sets([member["line"] for member in members])
    roots = np.array([member["root"] for member in members])
    sizes = np.diff(offsets)
    in_probe = np.zeros(shingles.max() + 1, np.int32)
    for probe, stop in enumerate(tile_ends.tolist()):
        if not members[probe]["probes"] or probe + 1 == stop:
            continue
        candidates = slice(probe + 1, stop)
        end = offsets[probe + 1]
        probe_shingles = shingles[offsets[probe] : end]
        in_probe[probe_shingles] = 1
        hits = in_probe.take(shingles[end : offsets[stop]])
        in_probe[probe_shingles] = 0
        intersections = np.add.reduceat(hits, offsets[candidates] - end, dtype=np.int32)
        similarities = intersections / (
            sizes[probe] + sizes[candidates] - intersections
        )
        for other in probe + 1 + np.flatnonzero(similarities >= config.threshold):
            if roots[other] != roots[probe]:
                yield roots[probe], roots[other]
                roots[roots == roots[other]] = roots[probe]
