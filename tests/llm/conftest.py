"""Fixtures for the corpus operators."""

import base64
import os
from collections.abc import Callable, Sequence
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from graphlake.llm.bpe import DEFAULT_RANK_FILE, SPLIT_PATTERN, Vocabulary

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    *(
        "key",
        "_key",
        "_hash",
        "row",
        "count",
        "digest",
        "winner",
        "fingerprint",
        "root",
        "size",
    ),
    *(
        "copies",
        "stratum",
        "score",
        "kept",
        "lines",
        "words",
        "part",
        "draw",
        "rank",
        "a.b",
    ),
)


@pytest.fixture
def documents(frame) -> Callable[..., DataFrame]:
    """Return a factory that builds documents from tuples, adding columns to test name collisions."""

    def build(rows: Sequence[tuple], *extra_columns: str) -> DataFrame:
        schema = ", ".join(
            ["doc_id bigint", *(f"{c} string" for c in ("text", *extra_columns))]
        )
        return frame(rows, schema).withColumns(
            dict.fromkeys(CLASHING_COLUMNS, lit("extra"))
        )

    return build


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def library_encoding() -> Callable[[str], tiktoken.Encoding]:
    """Return a function that loads a rank file as a reference tiktoken encoding."""

    def load(name: str = DEFAULT_RANK_FILE) -> tiktoken.Encoding:
        lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        return tiktoken.Encoding(
            name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    return load
