"""Test that exact deduplication gives the same result regardless of heavy-hitter selection."""

import hashlib
from collections import Counter

import duckdb
import pytest

from graphlake.llm import exact_dedup, queries
from graphlake.llm.heavy_hitters import find_heavy_hitter_candidates
from graphlake.sql import get_statement
from tests.comparing import assert_tables_equal, rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_document_rows,
    generate_text,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *("ONE", "two  words", "école école école", "x" * 3_000_000, "X" * 3_000_000),
    *(generate_text(n % 15) for n in range(25)),
    *["Hot", "hOT"] * 20,
]
INPUT_ROWS = [*make_document_rows(TEXTS), (500, "twice"), (500, "twice")]
NORMALISED_TEXTS = {text: ascii_lower(text) for _, text in INPUT_ROWS}


def get_expected_survivor(text: str | None) -> tuple[tuple, int]:
    group = [
        row for row in INPUT_ROWS if NORMALISED_TEXTS[row[1]] == NORMALISED_TEXTS[text]
    ]
    return max(group, key=lambda row: (row[0] is not None, row[0])), len(group)


@pytest.mark.parametrize("counters", [1, 3, 1000])
def test_groups_match_brute_force(documents, counters):
    expected = []
    for doc_id, text in INPUT_ROWS:
        survivor, group_size = get_expected_survivor(text)
        digest = hashlib.sha256(NORMALISED_TEXTS[text].encode()).hexdigest()
        expected.append(
            (doc_id, survivor[0], group_size, survivor == (doc_id, text), digest)
        )
    groups_df = exact_dedup.exact_duplicate_groups(documents(INPUT_ROWS), counters)
    assert Counter(rows(groups_df)) == Counter(expected)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(documents, as_if_large):
    input_df = documents(INPUT_ROWS)
    deduped_df = exact_dedup.drop_exact_duplicates(input_df, counters=3)
    assert deduped_df.columns == input_df.columns
    expected = {get_expected_survivor(text)[0] for _, text in INPUT_ROWS}
    assert Counter(rows(deduped_df.select("doc_id", "text"))) == Counter(expected)


def test_empty_input_returns_no_groups(documents):
    assert not rows(exact_dedup.exact_duplicate_groups(documents([])))


def test_heavy_hitter_candidates_include_frequent_values_within_counter_limit(spark):
    skewed_expr = "CASE WHEN id % 9 = 0 THEN -1 WHEN id < 7000 THEN -2 ELSE id END AS n"
    values_df = spark.range(60_000, numPartitions=3).selectExpr(skewed_expr)
    candidates = rows(find_heavy_hitter_candidates(values_df, counters=10))
    assert len(candidates) <= 10 and {(-1,), (-2,)} <= set(candidates)


def test_query_matches_reference_sql(spark, data_root):
    data_path = data_root / "sf0.01"
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_path}/documents.parquet'")
    expected = connection.sql(get_statement("exact_duplicate_groups")).to_arrow_table()
    assert_tables_equal(queries.exact_duplicate_groups(spark, str(data_path)), expected)
