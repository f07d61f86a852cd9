"""Arrow and NumPy array helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers with well-distributed bits: the golden ratio and a MurmurHash3 constant.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MIX_MULTIPLIER = np.uint32(0x85EBCA6B)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks holding about ``block_bytes`` of a string or binary column.

    A block ends with the row that reaches the limit, so task memory depends on the block size and
    the largest row, regardless of Spark's batch size.
    """
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        )
        start = 0
        while (
            stop := np.searchsorted(offsets, offsets[start] + remaining_bytes)
        ) <= len(batch):
            yield pa.concat_batches([*pending, batch[start:stop]])
            pending = []
            remaining_bytes = block_bytes
            start = stop
        if start < len(batch):
            pending.append(pa.concat_batches([batch[start:]]))
            remaining_bytes -= offsets[-1] - offsets[start]
    if pending:
        yield pa.concat_batches(pending)
    # The Python worker outlives the task and would otherwise hold on to this memory while idle.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    if not isinstance(lengths, np.ndarray):
        lengths = np.fromiter(lengths, np.int64)
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def build_list_array(
    offsets: np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Build a list array by splitting ``values`` at the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concatenate_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets into a single list."""
    return build_list_array(lists.offsets.to_numpy()[offsets], lists.values)


def get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def build_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array by splitting ``data`` at the offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_ngram_hashes(text: str, max_n: int) -> Iterator[np.ndarray]:
    """Yield the 32-bit hashes of all character n-grams, for each n from 1 to ``max_n``."""
    char_hashes = mix_bits(
        np.frombuffer(text.encode("utf-32-le"), np.uint32) + _HASH_MULTIPLIER
    )
    hashes = char_hashes
    yield hashes
    for offset in range(1, max_n):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + char_hashes[offset:]
        yield hashes


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 32-bit mix in which every input bit affects every output bit."""
    values = (values ^ (values >> 16)) * _MIX_MULTIPLIER
    values = (values ^ (values >> 13)) * _HASH_MULTIPLIER
    return values ^ (values >> 16)
