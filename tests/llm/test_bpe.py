"""Tests that BPE encoding matches tiktoken and that decoding restores the original bytes."""

import hashlib
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from graphlake.llm import bpe, queries
from graphlake.llm.batches import rebatch_by_bytes
from graphlake.llm.merge_replay import apply_merges
from tests.comparing import rows
from tests.llm.samples import EDGE_CASE_TEXTS, make_document_rows, generate_text

REPETITIVE_TEXTS = [
    unit * count
    for unit in ("a", "ab", " ", "=", "\n", "é", "0")
    for count in (3, 64, 1001)
]


def test_encode_matches_tiktoken_and_round_trips(
    documents, vocabulary, library_encoding, monkeypatch
):
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 2000)
    doc_rows = make_document_rows(
        [*EDGE_CASE_TEXTS, generate_text(0, 100_000), *REPETITIVE_TEXTS]
    )
    reference = library_encoding()
    encoded = bpe.encode(documents(doc_rows), vocabulary)
    assert Counter((doc_id, tuple(ids)) for doc_id, ids in rows(encoded)) == Counter(
        (doc_id, tuple(reference.encode_ordinary(text or "")))
        for doc_id, text in doc_rows
    )
    assert Counter(rows(bpe.decode(encoded, vocabulary))) == Counter(
        (doc_id, (text or "").encode()) for doc_id, text in doc_rows
    )


@pytest.mark.parametrize("name", [bpe.DEFAULT_RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_encode_matches_tiktoken_on_arbitrary_text(library_encoding, name):
    vocabulary = bpe.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], name))
    reference = library_encoding(name)
    characters = st.sampled_from("  \n\t 'stlaaé日1.") | st.characters(
        exclude_categories=["Cs", "Cn"]
    )

    @settings(max_examples=80, deadline=None, database=None)
    @given(st.lists(st.text(characters, max_size=60), max_size=30))
    def check(texts):
        encoded = vocabulary.encode(pa.array(texts, pa.string()))
        assert encoded.to_pylist() == [
            reference.encode_ordinary(text) for text in texts
        ]
        assert vocabulary.decode(encoded).to_pylist() == [
            text.encode() for text in texts
        ]

    check()


def test_apply_merges_maps_each_token_to_its_id(vocabulary):
    token_ids = apply_merges(vocabulary.tokens, vocabulary.merges)
    assert token_ids.to_pylist() == [[token_id] for token_id in range(vocabulary.size)]


def test_handles_unknown_ids_nulls_and_invalid_utf8(spark, vocabulary):
    ids = spark.sql(
        "VALUES (1, array(64, NULL, -1, 50256, 65)), (2, NULL) t(doc_id, token_ids)"
    )
    assert rows(bpe.decode(ids, vocabulary)) == [(1, b"ab"), (2, b"")]
    # Intentionally invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    encoded = bpe.encode(invalid_utf8_df, vocabulary, with_decoded=True)
    assert rows(encoded.select("decoded")) == [("a�".encode(),)]


def test_handles_empty_input_and_rejects_incomplete_vocabulary(documents, vocabulary):
    assert not rows(bpe.encode(documents([]), vocabulary))
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary.of({b"a": 0})


def test_rebatch_by_bytes_preserves_rows_and_order():
    texts = ["a" * (n % 7) * 3 for n in range(50)] + [None, "b" * 100]
    batches = pa.table({"text": texts}).to_batches(max_chunksize=3)
    blocks = [
        block["text"].to_pylist() for block in rebatch_by_bytes(batches, "text", 40)
    ]
    assert [text for block in blocks for text in block] == texts
    assert all(len("".join(filter(None, block[:-1]))) < 40 for block in blocks)


def test_token_digests_match_tiktoken(spark, data_root, library_encoding):
    data_path = data_root / "sf0.001"
    reference = library_encoding()
    expected = []
    for doc_id, text, *_ in rows(pq.read_table(data_path / "documents.parquet")):
        ids = reference.encode_ordinary(text)
        digests = (
            hashlib.sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows(queries.token_digests(spark, str(data_path))) == expected
