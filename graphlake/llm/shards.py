"""Write a corpus as pre-shuffled binary token shards for training.

Documents are concatenated into one token stream, each followed by an end-of-text id, and split
into fixed-length sequences. A keyed Feistel permutation assigns each sequence a slot, so the global
shuffle needs no sort on a random key. Each slot range maps to one task and one file.
"""

import math
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    crc32,
    explode,
    expr,
    inline,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from graphlake.llm.batches import build_binary_array, rebatch_by_bytes
from graphlake.llm.bpe import BLOCK_BYTES, Vocabulary
from graphlake.llm.corpus import freeing_shuffles, sanitized_text
from graphlake.llm.shard_format import MANIFEST_FILE, ShardLayout, shard_name
from graphlake.operators.frames import create_local_df
from graphlake.storage import files
from graphlake.storage.output import OutputFolder
from graphlake.storage.scratch import store

INDEX_SCHEMA = (
    "slot bigint, sequence bigint, shard string, byte_offset bigint, n_tokens bigint, "
    "doc_ids array<bigint>, doc_starts array<bigint>, crc32 bigint"
)


@dataclass(frozen=True)
class ShardSettings:
    """Settings for splitting, shuffling and sharding token sequences."""

    sequence_length: int = 2048
    sequences_per_shard: int = 4096
    key: str = "epoch-0"
    # Number of write batches. Shuffle files hold only one batch's tokens at a time, and an
    # interrupted job keeps its completed batches. Does not affect the results.
    waves: int = 4


def write_training_shards(
    documents: DataFrame,
    vocabulary: Vocabulary,
    folder: OutputFolder,
    settings: ShardSettings = ShardSettings(),
) -> DataFrame:
    """Write the shards, their ``index`` table and finally a manifest, then return the index.

    The index has one row per sequence: its ``slot``, its stream position (``sequence``), its
    ``shard`` and ``byte_offset``, ``n_tokens`` before padding, its ``doc_ids`` and their
    ``doc_starts``, and the ``crc32`` of its bytes. Only the last sequence in the stream is padded,
    using end-of-text ids. The same rows and key produce identical bytes regardless of partitioning.

    Every input row is written, including duplicates and rows with a null id. Null or empty text is
    encoded as a single end-of-text id, and empty input produces a manifest with no shards.
    """
    spark = documents.sparkSession
    token_bytes = 2 if vocabulary.size < 1 << 16 else 4
    with freeing_shuffles(spark):
        token_stream = store(
            _build_token_stream(documents, vocabulary, token_bytes, settings.key),
            compact=True,
            checksum=F.sum(crc32("tokens").cast("decimal(38)")),
        )
        positioned_df, n_tokens = _with_global_offsets(token_stream.frame)
        layout = ShardLayout(
            n_tokens,
            settings.sequence_length,
            settings.sequences_per_shard,
            token_bytes,
            vocabulary.size,
            settings.key,
        )
        plan = asdict(layout) | {
            "waves": settings.waves,
            "sum": str(token_stream.metrics["checksum"]),
        }
        if folder.once("plan", lambda: plan) != plan:
            raise ValueError(
                f"{folder.root} was begun with other documents or settings"
            )
        shards_per_batch = max(1, math.ceil(layout.n_shards / settings.waves))
        for first_shard in range(0, layout.n_shards, shards_per_batch):
            shards = range(
                first_shard, min(first_shard + shards_per_batch, layout.n_shards)
            )
            folder.once(
                f"wave-{first_shard}",
                partial(_write_shard_batch, positioned_df, layout, shards, folder),
            )
        token_stream.drop()
    files.make_folder(spark, folder.path("index"))
    files.write_json(spark, folder.path(MANIFEST_FILE), asdict(layout))
    return spark.read.schema(INDEX_SCHEMA).parquet(
        folder.path("index"), recursiveFileLookup=True
    )


def _build_token_stream(
    documents: DataFrame, vocabulary: Vocabulary, token_bytes: int, shuffle_key: str
) -> DataFrame:
    """Tokenise documents in keyed hash order, with ``start`` offsets local to each partition."""

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_offset = 0
        for batch in rebatch_by_bytes(batches, "text", BLOCK_BYTES):
            encoded = vocabulary.encode(batch["text"])
            offsets = encoded.offsets.to_numpy()
            token_ids = encoded.values.to_numpy().astype(f"<u{token_bytes}")
            token_ids = np.insert(token_ids, offsets[1:], vocabulary.size)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": batch["part"],
                    "start": base_offset + offsets[:-1],
                    "length": np.diff(offsets),
                    "tokens": build_binary_array(offsets * token_bytes, token_ids).cast(
                        pa.binary()
                    ),
                }
            )
            base_offset += len(token_ids)

    texts_df = documents.select(
        col("doc_id").cast("bigint"), sanitized_text().alias("text")
    )
    sort_keys = [xxhash64("doc_id", lit(shuffle_key)), "doc_id", xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_df.withColumn("part", spark_partition_id()).mapInArrow(
        tokenise, "doc_id bigint, part int, start bigint, length bigint, tokens binary"
    )


def _with_global_offsets(stream_df: DataFrame) -> tuple[DataFrame, int]:
    """Convert partition-local offsets to global offsets, collecting one count per partition."""
    token_counts = dict(
        sorted(stream_df.groupBy("part").agg(F.sum("length")).collect())
    )
    offsets = zip(
        token_counts, accumulate(token_counts.values(), initial=0), strict=False
    )
    offsets = create_local_df(stream_df.sparkSession, offsets, "part int, shift bigint")
    positioned_df = stream_df.join(broadcast(offsets), "part").withColumn(
        "start", expr("start + shift")
    )
    return positioned_df, sum(token_counts.values())


def _split_at_sequence_boundaries(placed: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split documents at sequence boundaries into chunks with a ``slot`` and an offset in it."""
    seq_len = layout.sequence_length
    token_bytes = layout.token_bytes

    @arrow_udf("bigint")
    def compute_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(layout.order.forward(sequence_ids.to_numpy()))

    start_sql = f"greatest(n * {seq_len} - start, 0)"
    end_sql = f"(n + 1) * {seq_len} - start"
    chunks_sql = f"""transform(
        sequence(start DIV {seq_len}, (start + length - 1) DIV {seq_len}),
        n -> struct(
            n AS sequence,
            greatest(start - n * {seq_len}, 0) AS place,
            substring(tokens, int({start_sql}) * {token_bytes} + 1, int({end_sql} - {start_sql}) * {token_bytes}) AS tokens
        )
    )"""
    # Wrap the UDF in a generator so that filtering on the slot does not start a second worker.
    slot = explode(array(compute_slots("sequence")))
    return placed.select("doc_id", inline(expr(chunks_sql))).withColumn("slot", slot)


def _write_shard_batch(
    placed: DataFrame, layout: ShardLayout, shards: range, folder: OutputFolder
) -> None:
    uri = files.to_arrow_uri(folder.spark, folder.root)
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for shard, shard_chunks in groupby(chunks, itemgetter("shard")):
            index_rows = _write_shard(uri, shard_name(shard), shard_chunks, layout)
            yield pa.RecordBatch.from_pylist(index_rows, schema)

    index_df = (
        _split_at_sequence_boundaries(placed, layout)
        .withColumn("shard", expr(f"slot DIV {layout.sequences_per_shard}"))
        .where(col("shard").between(shards[0], shards[-1]))
        .repartitionById(len(shards), (col("shard") - shards[0]).cast("int"))
        .sortWithinPartitions("slot", "place")
        .mapInArrow(write_partition, INDEX_SCHEMA)
    )
    folder.save(index_df.write.format("parquet"), "index", f"from-{shards[0]}")


def _write_shard(
    uri: str, name: str, chunks: Iterable[dict], layout: ShardLayout
) -> list[dict]:
    """Stream sorted chunks to a shard file and return its index rows.

    The write is idempotent: every attempt writes the same bytes to a temporary file and renames it
    only when complete, so failed and speculative tasks are safe.
    """
    file_system, root = fs.FileSystem.from_uri(uri)
    temp_path = posixpath.join(root, f".{name}.{uuid.uuid4().hex}")
    index_rows = []
    padding = np.full(
        layout.sequence_length, layout.end_of_text, layout.dtype
    ).tobytes()
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for (slot, sequence), sequence_chunks in groupby(
            chunks, itemgetter("slot", "sequence")
        ):
            doc_ids, doc_starts, doc_tokens = zip(
                *map(itemgetter("doc_id", "place", "tokens"), sequence_chunks)
            )
            tokens = b"".join(doc_tokens)
            padded = tokens + padding[len(tokens) :]
            stream.write(padded)
            index_rows.append(
                {
                    "slot": slot,
                    "sequence": sequence,
                    "shard": name,
                    "byte_offset": len(index_rows) * layout.stride,
                    "n_tokens": len(tokens) // layout.token_bytes,
                    "doc_ids": doc_ids,
                    "doc_starts": doc_starts,
                    "crc32": zlib.crc32(padded),
                }
            )
    file_system.move(temp_path, posixpath.join(root, name))
    return index_rows
