"""Vectorized application of BPE merges to a batch of words.

The words are concatenated and stored as linked lists of tokens. An inverted index maps each
mergeable token pair to its positions. Each merge is applied once, in rank order, to all its
positions in all words, and only the pairs adjacent to those positions are looked up again.
"""

import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from graphlake.llm.batches import build_list_array, get_data_and_offsets

_NONE = -1


@dataclass(frozen=True)
class MergeTable:
    """Lookup table from token pairs to merged tokens. A token's id is also its merge rank."""

    byte_tokens: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> Self:
        """Build the merge table from a vocabulary, which must have a token for every byte."""
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merged = zip(*merges, (np.iinfo(np.int64).max, _NONE), strict=True)
        byte_tokens = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(byte_tokens, np.array(pairs, np.int64), np.array(merged, np.int32))

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair has no merge."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(pairs)
        return np.where(self.pairs[indices] == pairs, self.merged[indices], _NONE)


class _PairIndex:
    """Inverted index from a merged token id to the positions of the pairs that produce it."""

    def __init__(self, size: int):
        self._due = np.full(size, _NONE, np.int32)
        self._postings: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def file(self, positions: np.ndarray, merged: np.ndarray) -> None:
        """Index the pairs starting at ``positions`` under their current merged token ids."""
        self._due[positions] = merged
        entries = (merged.astype(np.int64) << 32 | positions)[merged != _NONE]
        if not len(entries):
            return
        entries.sort()
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        stops = [*starts[1:], len(entries)]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, stops, strict=True
        ):
            if rank not in self._postings:
                self._postings[rank] = []
                heapq.heappush(self._ranks, rank)
            self._postings[rank].append(positions[start:stop])

    def withdraw(self, positions: np.ndarray) -> None:
        """Invalidate the pairs starting at ``positions``."""
        self._due[positions] = _NONE

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each merge in rank order, with the sorted positions where it is still valid."""
        while self._ranks:
            rank = heapq.heappop(self._ranks)
            positions = np.concatenate(self._postings.pop(rank), dtype=np.intp)
            positions = positions[self._due[positions] == rank]
            if len(positions):
                positions.sort()
                yield rank, positions


def apply_merges(words: pa.Array, table: MergeTable) -> pa.ListArray:
    """Return the token ids of each word. Words must be non-empty byte strings."""
    data, offsets = get_data_and_offsets(words)
    tokens = table.byte_tokens[data]
    next_pos = np.arange(1, len(data) + 1, dtype=np.int32)
    prev_pos = np.arange(-1, len(data) - 1, dtype=np.int32)
    next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = _NONE

    index = _PairIndex(len(data))
    byte_pairs = table.lookup(table.byte_tokens[:, None], table.byte_tokens)
    starts = prev_pos[prev_pos != _NONE]
    index.file(starts, byte_pairs[data[starts], data[starts + 1]])

    for token, positions in index:
        positions = _drop_overlapping_pairs(positions, next_pos)
        removed = next_pos[positions]
        tokens[positions], tokens[removed] = token, _NONE
        index.withdraw(removed)
        next_pos[positions] = successors = next_pos[removed]
        with_successor = positions[successors != _NONE]
        prev_pos[next_pos[with_successor]] = with_successor
        # A pair of two adjacent merged tokens is already covered by with_successor.
        predecessors = prev_pos[positions]
        predecessors[1:][predecessors[1:] == positions[:-1]] = _NONE
        affected = np.concatenate([predecessors[predecessors != _NONE], with_successor])
        index.file(affected, table.lookup(tokens[affected], tokens[next_pos[affected]]))

    remaining = np.flatnonzero(tokens != _NONE)
    return build_list_array(remaining.searchsorted(offsets), tokens[remaining])


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in an overlapping run such as "aaaa", starting from the left."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return positions[(indices - run_starts) % 2 == 0]
