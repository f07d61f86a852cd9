"""Test token shards for completeness, keyed shuffle order and resuming from any position."""

import json
import zlib
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from graphlake.llm.feistel import FeistelPermutation
from graphlake.llm.shard_format import MANIFEST_FILE, ShardLayout, read_sequences
from graphlake.llm.shards import ShardSettings, write_training_shards
from graphlake.storage.output import OutputFolder
from tests.comparing import get_file_mtimes, rows
from tests.llm.samples import EDGE_CASE_TEXTS, make_document_rows, generate_text

INPUT_ROWS = make_document_rows(
    [
        *EDGE_CASE_TEXTS,
        generate_text("long", 3000),
        *(generate_text(n, n) for n in range(30)),
    ]
)
SETTINGS = ShardSettings(sequence_length=32, sequences_per_shard=50, waves=2)


def read_shard_bytes(folder: OutputFolder) -> list[bytes]:
    return [path.read_bytes() for path in sorted(Path(folder.root).glob("*.bin"))]


def test_shards_round_trip_all_documents(
    documents, vocabulary, library_encoding, folder
):
    index = rows(
        write_training_shards(documents(INPUT_ROWS), vocabulary, folder, SETTINGS)
    )
    layout = ShardLayout(**json.loads(Path(folder.path(MANIFEST_FILE)).read_text()))
    sequences = np.stack(list(read_sequences(folder.root)))
    assert {len(shard) for shard in read_shard_bytes(folder)[:-1]} == {50 * 32 * 2}
    assert [row[0] for row in index] == list(range(len(sequences)))

    token_doc_ids = np.full(sequences.shape, None)
    for slot, _, shard, offset, n_tokens, doc_ids, starts, checksum in index:
        stored_bytes = Path(folder.path(shard)).read_bytes()[
            offset : offset + layout.stride
        ]
        assert (
            stored_bytes == sequences[slot].tobytes()
            and zlib.crc32(stored_bytes) == checksum
        )
        token_doc_ids[slot, :n_tokens] = np.repeat(
            doc_ids, np.diff([*starts, n_tokens])
        )

    slots = layout.order.forward(np.arange(len(sequences)))
    assert [index[slot][1] for slot in slots] == list(range(len(sequences)))
    tokens = sequences[slots].ravel()
    token_doc_ids = token_doc_ids[slots].ravel()
    reference_encoding = library_encoding()
    assert set(tokens[layout.n_tokens - 1 :]) == {layout.end_of_text}
    doc_ends = np.flatnonzero(tokens[: layout.n_tokens] == layout.end_of_text)
    actual = zip(
        token_doc_ids[doc_ends],
        (tuple(ids[:-1]) for ids in np.split(tokens, doc_ends + 1)),
        strict=False,
    )
    assert Counter(actual) == Counter(
        (n, tuple(reference_encoding.encode_ordinary(t or ""))) for n, t in INPUT_ROWS
    )

    for slot in (1, 50, 123, len(sequences)):
        assert [s.tolist() for s in read_sequences(folder.root, slot)] == sequences[
            slot:
        ].tolist()


def test_shard_bytes_depend_on_key_but_not_partitioning(
    spark, documents, vocabulary, tmp_path, as_if_large
):
    def write_and_read_shards(
        name: str, input_rows: list[tuple], **overrides
    ) -> list[bytes]:
        folder = OutputFolder.claim(spark, str(tmp_path / name), name)
        write_training_shards(
            documents(input_rows), vocabulary, folder, replace(SETTINGS, **overrides)
        )
        return read_shard_bytes(folder)

    baseline = write_and_read_shards("first", INPUT_ROWS)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    assert write_and_read_shards("reversed", INPUT_ROWS[::-1], waves=1) == baseline
    assert (
        write_and_read_shards("other key", INPUT_ROWS, waves=1, key="epoch-1")
        != baseline
    )


def test_resumed_job_skips_completed_waves(documents, vocabulary, folder):
    index = rows(
        write_training_shards(documents(INPUT_ROWS), vocabulary, folder, SETTINGS)
    )
    expected_bytes = read_shard_bytes(folder)
    mtimes_before = get_file_mtimes(folder.root)
    first_shard, *_, last_shard = sorted(Path(folder.root).glob("*.bin"))
    folder.revoke("wave-0")
    first_shard.write_bytes(b"cut off")

    with pytest.raises(ValueError, match="other documents"):
        write_training_shards(documents(INPUT_ROWS[1:]), vocabulary, folder, SETTINGS)
    assert (
        rows(write_training_shards(documents(INPUT_ROWS), vocabulary, folder, SETTINGS))
        == index
    )
    assert (
        read_shard_bytes(folder) == expected_bytes
        and get_file_mtimes(folder.root)[last_shard] == mtimes_before[last_shard]
    )


def test_empty_input_writes_manifest_without_shards(documents, vocabulary, folder):
    assert not rows(write_training_shards(documents([]), vocabulary, folder))
    assert not list(read_sequences(folder.root))


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    permutation = FeistelPermutation(size, "key")
    indexes = np.arange(size)
    assert sorted(permutation.forward(indexes)) == list(indexes)
    assert np.array_equal(permutation.inverse(permutation.forward(indexes)), indexes)
    with pytest.raises(ValueError):
        permutation.forward(np.array([size]))


def test_permutation_spreads_consecutive_indexes_uniformly_over_large_range():
    permutation = FeistelPermutation(10**15, "key")
    indexes = np.arange(10_000)
    slots = permutation.forward(indexes)
    assert np.array_equal(permutation.inverse(slots), indexes)
    assert np.bincount(slots // 10**14) == pytest.approx(1000, rel=0.15)
    assert abs(np.corrcoef(slots[:-1], slots[1:])[0, 1]) < 0.05
