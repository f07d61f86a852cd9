"""Test quality metrics against a reference implementation and check each filter rule."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from graphlake.llm import queries
from graphlake.llm.quality import QualityRules, get_violated_rule, clean_documents
from tests.comparing import rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    generate_text,
    split_words,
)

# Synthetic web page lines mapped to the rule they violate, or None if they pass.
LINES = {
    "Home | News | Sport | About us.": "navigation",
    "Shop » Garden tools » Rakes": "navigation",
    "Skip to main content.": "navigation",
    "This site uses cookies to improve your visit.": "boilerplate",
    "buy buy buy buy now now now now.": "boilerplate",
    "Posted in gardening": "punctuation",
    "cheap rakes garden tools best spades shovels hoes buckets hoses online": "punctuation",
    "Great### offer$$$ for%%% you&&& today.": "punctuation",
    "WIN!! BIG!! PRIZES!! NOW!!": "punctuation",
    "She asked, “Is 3 > 2?”": None,
    "今日は晴れです。": None,
    "It ends in a carriage return.\r": None,
    f"{generate_text(0)} The privacy policy was never mentioned again": None,
    " \t": None,
}


def compute_reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    duplicate_line_count = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        duplicate_line_count,
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_implementation(documents):
    rng = random.Random(0)
    repetitive_texts = [" ".join(rng.choices("ab", k=count)) for count in range(7, 60)]
    boundary_text = " ".join(
        [generate_text(1, 15), generate_text(2, 70), generate_text(1, 15)]
    )
    long_text = "\n".join(generate_text(n % 1500) for n in range(2000))
    input_rows = make_document_rows(
        [
            *EDGE_CASE_TEXTS,
            *LINES,
            *repetitive_texts,
            "a " * 8,
            "a " * 9,
            long_text,
            boundary_text,
        ]
    )
    actual = [row[:7] for row in rows(clean_documents(documents(input_rows)))]
    assert Counter(actual) == Counter(
        (n, *compute_reference_metrics(text)) for n, text in input_rows
    )


def test_reports_violated_rule_for_each_line(frame):
    lines_df = frame([(line,) for line in LINES], "line string")
    assert dict(rows(lines_df.select("line", get_violated_rule(col("line"))))) == LINES


def test_rejects_document_only_above_max_lost_percent(documents):
    valid_text = generate_text(0)
    noise = "#" * len(valid_text)
    input_df = documents(
        [
            (0, f"Menu\n{valid_text}\n"),
            (1, f"{noise}\n{valid_text}"),
            (2, f"{noise}#\n{valid_text}"),
        ]
    )
    cleaned_df = clean_documents(input_df, QualityRules(max_lost_percent=50))
    assert rows(cleaned_df.select("doc_id", "kept", "removed_by", "clean_text")) == [
        (0, True, ["navigation"], f"{valid_text}\n"),
        (1, True, ["punctuation"], valid_text),
        (2, False, ["punctuation"], valid_text),
    ]
    assert not rows(clean_documents(documents([])))


def test_query_agrees_with_labels_without_python_udfs(spark, data_root):
    data_path = data_root / "sf0.01"
    labels = dict(
        rows(pq.read_table(data_path / "labels.parquet", columns=["doc_id", "quality"]))
    )
    result_df = queries.document_quality(spark, str(data_path))
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
    predictions = rows(result_df.select("doc_id", "base_failed", "kept"))
    confusion_matrix = Counter(
        (labels.get(n), kept) for n, failed, kept in predictions if not failed
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )
