"""Test that each corpus pipeline stage is applied to the output of the previous stage."""

import hashlib
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from graphlake.storage.scratch import materialize
from tests.comparing import rows
from tests.llm.samples import SYLLABLES, generate_text


def collect_ids_per_stage(spark, docs_df) -> list[Counter]:
    columns, ids_per_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, "unused"))
        ids_per_stage.append(
            Counter(doc_id for (doc_id,) in rows(docs_df.select("doc_id")))
        )
    return ids_per_stage


def test_each_stage_drops_expected_rows(spark, documents):
    languages = [*SYLLABLES] * 20
    clean_rows = [
        (n, generate_text(n, 40, lang), lang, "ab"[n > 9])
        for n, lang in enumerate(languages)
    ]
    long_text = generate_text("long", 20_000)
    edge_case_rows = [
        (100, None, "ka", "a"),
        (101, "12 34", None, None),
        (102, clean_rows[0][1].upper(), "ka", "a"),
        (103, long_text, None, "b"),
        (104, f"{long_text} kari", "ka", "b"),
        (None, generate_text("no id"), "ka", None),
        clean_rows[1],
    ]
    input_ids = Counter(row[0] for row in clean_rows + edge_case_rows)
    (
        language_filtered_ids,
        exact_deduped_ids,
        near_deduped_ids,
        mixed_ids,
        tokenized_ids,
    ) = collect_ids_per_stage(
        spark, documents(clean_rows + edge_case_rows, "lang", "source")
    )
    assert language_filtered_ids == input_ids - Counter([100, 101])
    assert exact_deduped_ids == language_filtered_ids - Counter([0, 1])
    assert near_deduped_ids == exact_deduped_ids - Counter([104])
    assert (
        mixed_ids.keys() <= near_deduped_ids.keys()
        and mixed_ids[102] == mixed_ids[None] == 3
    )
    assert tokenized_ids == mixed_ids


def test_empty_input_returns_no_rows_at_any_stage(spark, documents):
    assert not any(collect_ids_per_stage(spark, documents([], "lang", "source")))


def test_run_returns_tokens_of_deduplicated_documents(
    spark, data_root, library_encoding
):
    data_path = data_root / "sf0.001"
    reference_encoding = library_encoding()
    texts = dict(
        rows(pq.read_table(data_path / "documents.parquet", columns=["doc_id", "text"]))
    )
    output_rows = rows(corpus_pipeline.run(spark, str(data_path)))
    for doc_id, n_tokens, _, decoded_digest, token_ids in output_rows:
        assert token_ids == reference_encoding.encode_ordinary(
            texts[doc_id]
        ) and n_tokens == len(token_ids)
        assert decoded_digest == hashlib.sha256(texts[doc_id].encode()).hexdigest()
    output_ids = {row[0] for row in output_rows}
    assert (
        len({texts[doc_id] for doc_id in output_ids})
        == len(output_ids)
        > len(texts) / 2
    )
