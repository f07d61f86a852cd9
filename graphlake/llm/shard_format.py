"""The token shard file format, and a reader that does not require Spark.

``shard-<n>.bin`` contains only little-endian token ids. Sequences have a fixed length, so a slot's
file and offset can be computed from its index, and a training run can resume with a single seek.
"""

import json
import math
import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyarrow import fs

from graphlake.llm.feistel import FeistelPermutation

MANIFEST_FILE = "manifest.json"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards, stored in the manifest."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    token_bytes: int
    end_of_text: int
    key: str

    @property
    def n_sequences(self) -> int:
        """The total number of sequences, one per slot."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files. Only the last one may be partially filled."""
        return math.ceil(self.n_sequences / self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * self.token_bytes

    @property
    def dtype(self) -> np.dtype:
        """The NumPy dtype of a stored token id."""
        return np.dtype(f"<u{self.token_bytes}")

    @property
    def order(self) -> FeistelPermutation:
        """The invertible permutation from a sequence's corpus position to its training slot."""
        return FeistelPermutation(self.n_sequences, self.key)


def shard_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:08d}.bin"


def read_sequences(folder: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the sequences in ``folder``, an absolute path or URI, from ``start_slot`` onward."""
    file_system, root = fs.FileSystem.from_uri(folder)
    with file_system.open_input_file(posixpath.join(root, MANIFEST_FILE)) as manifest:
        layout = ShardLayout(**json.load(manifest))
    if start_slot >= layout.n_sequences:
        return
    first_shard, slot_offset = divmod(start_slot, layout.sequences_per_shard)
    for shard in range(first_shard, layout.n_shards):
        with file_system.open_input_file(
            posixpath.join(root, shard_name(shard))
        ) as stream:
            stream.seek(slot_offset * layout.stride if shard == first_shard else 0)
            while sequence := stream.read(layout.stride):
                yield np.frombuffer(sequence, layout.dtype)
