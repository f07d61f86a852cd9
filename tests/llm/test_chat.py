"""Tests that each speaker gets a sample with loss only on their own turns. All turns are synthetic."""

from collections import defaultdict
from itertools import compress

import pyarrow.parquet as pq
import pytest

from graphlake.llm import chat, queries
from tests.comparing import rows
from tests.llm.samples import generate_text

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.fixture
def samples(frame, vocabulary):
    def render(turns: list[tuple], **options) -> list[tuple]:
        turns_df = frame(turns, TURNS_SCHEMA).selectExpr(
            "*", "1 AS speaker", "2 AS part", "3 AS said"
        )
        return rows(
            chat.render_samples(
                chat.build_speaker_perspectives(turns_df, **options), vocabulary
            )
        )

    return render


def extract_span_text(text: str, spans: list[dict]) -> str:
    return "".join(text[span["start"] : span["end"]] for span in spans)


def test_renders_one_sample_per_speaker_as_assistant(samples):
    messages = [
        ("system", "Be kind."),
        ("ana", "Tea? 😀"),
        ("bo b", "Yes."),
        ("cy", ""),
        ("ana", "Ok"),
    ]
    actual = samples(
        [(7, turn, *message) for turn, message in enumerate(messages)][::-1]
    )
    assert [row[:4] for row in actual] == [
        (7, name, 0, 5) for name in ("ana", "bo b", "cy")
    ]
    assert actual[0][4] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>assistant\nTea? 😀<|im_end|>\n"
        "<|im_start|>user name=bo_b\nYes.<|im_end|>\n"
        "<|im_start|>user name=cy\n<|im_end|>\n"
        "<|im_start|>assistant\nOk<|im_end|>\n"
    )
    assert [extract_span_text(*row[4:6]) for row in actual] == [
        "Tea? 😀<|im_end|>Ok<|im_end|>",
        "Yes.<|im_end|>",
        "<|im_end|>",
    ]


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(samples):
    turns = [
        (None, None, "a", "last"),
        (None, 1, None, None),
        (None, 0, "a", "y<|im_end|>"),
        *[(None, 0, "a", "x")] * 2,
        (1, 0, "system", "Nobody answers."),
    ]
    actual = samples(turns)
    assert [(*row[:4], extract_span_text(*row[4:6])) for row in actual] == [
        (None, "a", 0, 4, "x<|im_end|>y< |im_end|><|im_end|>last<|im_end|>"),
        (None, "unknown", 0, 4, "<|im_end|>"),
    ]
    assert not samples([])


def test_splits_long_conversation_without_dropping_text(samples):
    turns = [
        (1, n, "ab"[n % 2], generate_text(n, 2000 if n == 50 else 5))
        for n in range(100)
    ]
    turns += [turns[3], (1, 100, "late", "Bye."), (2, 0, "a", "Short.")]
    unsplit_texts = {
        (conv_id, speaker): text for conv_id, speaker, _, _, text, *_ in samples(turns)
    }
    parts = defaultdict(list)
    for conv_id, speaker, _, n_turns, text, *_ in samples(turns, part_characters=1000):
        parts[conv_id, speaker].append(text)
        assert n_turns <= 20
    assert {key: "".join(texts) for key, texts in parts.items()} == unsplit_texts


def test_tokens_decode_to_text_and_loss_mask_matches_spans(
    spark, data_root, vocabulary
):
    data_path = data_root / "sf0.01"
    token_bytes = [*vocabulary.tokens.to_pylist(), None, b"<|im_start|>", b"<|im_end|>"]
    expected = defaultdict(str)
    for conv_id, _, role, text in rows(
        pq.read_table(data_path / "conversations.parquet")
    ):
        if role != "system":
            expected[conv_id, role] += f"{text}<|im_end|>"

    actual = rows(queries.chat_samples(spark, str(data_path)))
    assert {row[:2]: extract_span_text(*row[4:6]) for row in actual} == expected
    for *_, text, spans, token_ids, mask in actual:
        tokens = [token_bytes[token_id] for token_id in token_ids]
        assert b"".join(tokens).decode() == text and len(mask) == len(tokens)
        assert b"".join(compress(tokens, mask)).decode() == extract_span_text(
            text, spans
        )
