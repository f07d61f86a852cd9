"""Build chat training samples, one per participant, with that participant as the assistant.

A three-person conversation produces three samples. In each, one participant is the assistant and
the others are named users. Loss applies only to the assistant's content and end-of-turn token::

    <|im_start|>user name=ana
    Is it raining?<|im_end|>
    <|im_start|>assistant
    Not yet.<|im_end|>
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from graphlake.llm.batches import (
    rebatch_by_bytes,
    concatenate_lists,
    build_list_array,
    lengths_to_offsets,
)
from graphlake.llm.bpe import BLOCK_BYTES, Vocabulary
from graphlake.llm.corpus import WHITESPACE_PATTERN, sanitized_text
from graphlake.operators.joins import many_to_many_join, lookup_join
from graphlake.operators.ordering import OrderedGroups
from graphlake.storage.scratch import materialize, store

# ChatML special tokens. They are assigned the two ids after end-of-text.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM_SPEAKER = "system"
UNKNOWN_SPEAKER = "unknown"
MAX_PART_CHARACTERS = 1 << 17
# Approximate number of characters that the special tokens and header add to a turn.
_TURN_OVERHEAD = 40

_SAMPLE_SCHEMA = (
    "conv_id bigint, speaker string, part bigint, n_turns int, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>, "
    "token_ids array<int>, loss_mask array<boolean>"
)


def build_speaker_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    part_characters: int = MAX_PART_CHARACTERS,
) -> DataFrame:
    """Return ``conv_id``, ``speaker``, ``part`` and ``messages`` per conversation and participant.

    ``turns`` must have ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``.
    Each message has a ``role``, a ``name`` (users only) and ``content``. The ``system`` speaker
    keeps its role and is not a participant, so a system-only conversation produces no rows. Long
    conversations are split at turn boundaries: a turn's part is its starting character offset
    divided by ``part_characters``, rounded down. Turns are never dropped or truncated.

    Turns are ordered by number, nulls last, with ties broken by speaker and text. Duplicate rows
    count once. Null text is treated as empty, a null speaker as ``unknown``, and null ids as one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    normalized_turns = turns.select(
        concat_ws("", "conv_id").alias("dialogue"),
        col("conv_id").cast("bigint"),
        struct(
            col("turn").isNull().alias("unnumbered"),
            "turn",
            make_valid_utf8(coalesce(speaker_col, lit(UNKNOWN_SPEAKER))).alias("name"),
            sanitized_text().alias("content"),
        ).alias("said"),
    )
    turn_length = length("said.content").cast("bigint") + _TURN_OVERHEAD
    conv_lengths = normalized_turns.groupBy("dialogue").agg(
        F.sum(turn_length).alias("length")
    )
    long_convs = store(
        conv_lengths.where(col("length") > part_characters).select("dialogue")
    )

    short_conv_turns = lookup_join(
        normalized_turns, long_convs.frame, ["dialogue"], "anti"
    )
    parts = _collect_turns(short_conv_turns.withColumn("part", lit(0).cast("bigint")))
    perspectives = parts.withColumn("speaker", explode(_participants()))
    if long_convs.rows:
        long_conv_turns = lookup_join(
            normalized_turns, long_convs.frame, ["dialogue"], "semi"
        ).distinct()
        ordered_turns = OrderedGroups.of(long_conv_turns, ["dialogue"], ["said"])
        ordered_turns = ordered_turns.with_earlier(before=(F.sum, turn_length)).rows
        part_index = expr(f"coalesce(before, 0) DIV {part_characters}")
        parts = materialize(
            _collect_turns(ordered_turns.withColumn("part", part_index))
        )
        speakers = parts.select(
            "dialogue", explode(_participants()).alias("speaker")
        ).distinct()
        perspectives = perspectives.unionByName(
            many_to_many_join(parts, materialize(speakers), ["dialogue"])
        )

    def to_message(turn: Column) -> Column:
        name = turn["name"]
        is_assistant = turn["name"] == col("speaker")
        role = (
            when(is_assistant, "assistant")
            .when(name == SYSTEM_SPEAKER, SYSTEM_SPEAKER)
            .otherwise("user")
        )
        display_name = when(role == "user", name)
        return struct(
            role.alias("role"),
            display_name.alias("name"),
            turn["content"].alias("content"),
        )

    messages = transform("turns", to_message).alias("messages")
    return perspectives.select("conv_id", "speaker", "part", messages)


def render_samples(perspectives: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``messages`` of :func:`build_speaker_perspectives` with ChatML and loss masks.

    ``text`` contains ``n_turns`` turns, and ``loss_spans`` are the half-open code point ranges to
    train on. ``token_ids`` encode the same text, and ``loss_mask`` flags the tokens to train on.
    No token crosses a span boundary. ``<|`` is escaped as ``< |`` to block special token injection.
    """

    def escape_special_tokens(text: Column) -> Column:
        return replace(text, lit("<|"), lit("< |"))

    def make_segment(text: Column | str, has_loss: Column | bool = False) -> Column:
        return struct(lit(text).alias("text"), lit(has_loss).alias("loss"))

    def to_segments(message: Column) -> Column:
        name = concat(
            lit("name="),
            regexp_replace(
                escape_special_tokens(message["name"]), WHITESPACE_PATTERN, "_"
            ),
        )
        header = concat(concat_ws(" ", message["role"], name), lit("\n"))
        is_assistant = message["role"] == "assistant"
        return array(
            make_segment(TURN_START),
            make_segment(header),
            make_segment(escape_special_tokens(message["content"]), is_assistant),
            make_segment(TURN_END, is_assistant),
            make_segment("\n"),
        )

    def add_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches, "text", BLOCK_BYTES // 2):
            samples = block.drop_columns("segments")
            for name, column in _build_loss_masks(
                block["segments"], vocabulary
            ).items():
                samples = samples.append_column(name, column)
            yield samples

    return (
        perspectives.select(
            *("conv_id", "speaker", "part"),
            size("messages").alias("n_turns"),
            flatten(transform("messages", to_segments)).alias("segments"),
        )
        .withColumn("text", array_join("segments.text", ""))
        .mapInArrow(add_masks, _SAMPLE_SCHEMA)
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    grouped = turns.groupBy("dialogue", "conv_id", "part")
    return grouped.agg(sort_array(collect_set("said")).alias("turns"))


def _participants() -> Column:
    return array_remove(array_distinct("turns.name"), SYSTEM_SPEAKER)


def _build_loss_masks(
    samples: pa.ListArray, vocabulary: Vocabulary
) -> dict[str, pa.Array]:
    """Compute the loss spans, token ids and loss mask from each sample's segments."""
    segment_counts = samples.value_lengths().to_numpy()
    offsets = lengths_to_offsets(segment_counts)
    segments = samples.flatten()
    texts = segments.field("text")
    has_loss = segments.field("loss").to_numpy(zero_copy_only=False)

    char_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    sample_starts = char_offsets[offsets[:-1]].repeat(segment_counts)
    starts = (char_offsets[:-1] - sample_starts)[has_loss]
    ends = (char_offsets[1:] - sample_starts)[has_loss]
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])

    # A turn appears in every participant's sample, so dictionary-encode to tokenize it only once.
    # The special tokens take the first two dictionary entries.
    segment_texts = pa.concat_arrays(
        [pa.array([TURN_START, TURN_END], texts.type), texts]
    )
    segment_texts = segment_texts.dictionary_encode()
    special_token_ids = pa.array(
        [[vocabulary.size + 1], [vocabulary.size + 2]], pa.list_(pa.int32())
    )
    segment_token_ids = pa.concat_arrays(
        [special_token_ids, vocabulary.encode(segment_texts.dictionary[2:])]
    )
    segment_token_ids = segment_token_ids.take(segment_texts.indices[2:])
    token_ids = concatenate_lists(segment_token_ids, offsets)
    return {
        "loss_spans": build_list_array(lengths_to_offsets(has_loss)[offsets], spans),
        "token_ids": token_ids,
        "loss_mask": build_list_array(
            token_ids.offsets,
            has_loss.repeat(segment_token_ids.value_lengths().to_numpy()),
        ),
    }
