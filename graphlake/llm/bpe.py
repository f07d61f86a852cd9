"""Byte-level BPE encoding and decoding by corpus-level merge replay.

Words are encoded in bulk. Each task processes its partition in blocks: it deduplicates a block's
words, applies the vocabulary's merges to all of them at once and assembles each text's token ids
from the result. No shuffle is needed, and the ids match those of the tiktoken library.
"""

import base64
import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from graphlake.llm.batches import (
    build_binary_array,
    rebatch_by_bytes,
    concatenate_lists,
    lengths_to_offsets,
    get_data_and_offsets,
)
from graphlake.llm.corpus import select_texts
from graphlake.llm.merge_replay import MergeTable, apply_merges

# Pre-tokenization pattern that splits text into words for GPT-2 family vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Larger blocks re-encode fewer words, but a block needs about 20 times its size in memory.
BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes indexed by id, the merge table and the split pattern."""

    tokens: pa.Array
    merges: MergeTable
    pattern: str

    @classmethod
    def of(cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN) -> Self:
        """Build a vocabulary from the token ranks produced by BPE training.

        The matches of ``pattern`` must cover any input text, and no match may contain a visible
        character followed by a space. The patterns of common byte-level tokenizers satisfy this.
        """
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        return cls(tokens, MergeTable.of(ranks), pattern)

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a file of ``<base64 token> <rank>`` lines, by default from ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @property
    def size(self) -> int:
        """The vocabulary size, which is also the first id available for special tokens."""
        return len(self.tokens)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a block of texts as token ids, treating nulls as empty."""
        phrases, text_offsets = _split_into_phrases(texts)
        words, phrase_offsets = self._words(phrases.dictionary)
        word_token_ids = apply_merges(words.dictionary, self.merges)
        phrase_token_ids = concatenate_lists(
            word_token_ids.take(words.indices), phrase_offsets
        )
        return concatenate_lists(phrase_token_ids.take(phrases.indices), text_offsets)

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes, skipping null and unknown ids."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        known_ids = pa.array(ids, mask=(ids < 0) | (ids >= self.size))
        data, offsets = get_data_and_offsets(self.tokens.take(known_ids))
        list_offsets = lengths_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        return build_binary_array(offsets[list_offsets], data).cast(pa.binary())

    def _words(self, phrases: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split phrases with the pattern, returning the words and each phrase's offset into them."""
        data, offsets = get_data_and_offsets(phrases)
        # Most adjacent phrases also meet at a safe boundary, so one regex call can cover many.
        chunks = build_binary_array(
            offsets[~_find_safe_boundaries(data)[offsets]], data
        )
        find_words = regex.compile(self.pattern).findall
        matches = []
        for chunk in chunks.to_pylist():
            matches += find_words(chunk.decode(), concurrent=False)
        words = pa.array(matches, pa.large_string())
        return words.dictionary_encode(), get_data_and_offsets(words)[1].searchsorted(
            offsets
        )


def _split_into_phrases(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at safe boundaries, returning the phrases and each text's offset into them.

    The phrases are dictionary-encoded, so the expensive regex scans each distinct one only once.
    """
    data, offsets = get_data_and_offsets(texts)
    is_boundary = _find_safe_boundaries(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_binary_array(
        boundaries, data
    ).dictionary_encode(), boundaries.searchsorted(offsets)


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag offsets between a visible ASCII character and a space, which always separate words."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
    )
    return is_boundary


def encode(
    documents: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each document's ``text`` into ``doc_id`` and ``token_ids``, without special tokens.

    ``with_decoded`` adds ``decoded``, the ids decoded back to bytes, in the same pass. Every input
    row produces one output row, including duplicates and rows with a null id. Null or empty text
    has no tokens, and invalid UTF-8 is treated as U+FFFD.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Halve the block size, since the token ids and decoded bytes are larger than the text.
        for block in rebatch_by_bytes(batches, "text", BLOCK_BYTES // 2):
            columns = {
                "doc_id": block["doc_id"],
                "token_ids": vocabulary.encode(block["text"]),
            }
            if with_decoded:
                columns["decoded"] = vocabulary.decode(columns["token_ids"])
            yield pa.record_batch(columns)

    schema = "doc_id bigint, token_ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )
    return select_texts(documents).mapInArrow(encode_blocks, schema)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the bytes ``decoded`` from ``token_ids`` for every input row.

    Nulls and out-of-vocabulary ids, such as special tokens, are skipped.
    """
    decode_udf = arrow_udf(lambda token_ids: vocabulary.decode(token_ids), "binary")
    return encoded_df.select("doc_id", decode_udf("token_ids").alias("decoded"))


def with_digests(encoded_df: DataFrame) -> DataFrame:
    """Compute token counts and checksums from ``token_ids`` and ``decoded`` for comparing runs.

    ``ids_sha256`` hashes the space-separated decimal ids, and ``decoded_sha256`` hashes the bytes.
    """
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )
