"""Quality filtering: remove lines that violate a rule, then flag documents that lose too much text.

All logic is built from row-level column expressions, so the job is a single scan in the JVM.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    expr,
    get,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from graphlake.functions import bind
from graphlake.llm.corpus import WORD_PATTERN, select_texts, split_words

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Sentence terminators in Latin, CJK, Arabic and Indic scripts, and closing marks that may follow.
SENTENCE_END_PATTERN = "[.!?…。！？؟।]"
CLOSING_PUNCTUATION_PATTERN = r"""["'”’»)\]\s]*"""
EMPHASIS_MARKS = "!?"
EMPHASIS_PATTERN = f"[{EMPHASIS_MARKS}]{{2,}}"
REPEATED_WORD_PATTERN = r"(?<!\S)(\S++)(?= \1(?!\S))"
MENU_MARKS = "|>»›·•"
MENU_SEPARATOR_PATTERN = f"[{MENU_MARKS}](?<= .)(?= )"
# Site navigation labels, matched against the whole line.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "share",
    "(log|sign) ?(in|out|up)",
    "(next|previous)( page| post| article)?",
    "page \\d+( of \\d+)?",
    "(read|load|show) more",
    "skip to (main )?content",
    "back to top",
    "(about|contact) us",
)
# Phrases typical of banners, footers and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie (policy|settings)",
    "(uses?|accept( all)?) cookies",
    "terms (of use|of service|and conditions)",
    "enable javascript",
    "javascript is (disabled|required)",
    "subscribe to our",
    "follow us on",
    "click here",
    "lorem ipsum",
)
REPEAT_NGRAM_SIZE = 8


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters."""

    # A line shorter than this is a fragment unless it ends with terminal punctuation.
    fragment_length: int = 60
    # A longer line is treated as prose even if it contains a boilerplate phrase.
    boilerplate_length: int = 200
    max_symbol_percent: int = 10
    # Fewer words per segment indicate a menu (split on separators) or excessive emphasis ("!!").
    min_words_per_break: int = 4
    max_lost_percent: int = 40
    min_words: int = 20
    max_repeat_percent: int = 30


def get_violated_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return ``navigation``, ``boilerplate`` or ``punctuation``; null for a valid or blank line."""

    def count_matches(pattern: str) -> Column:
        return regexp_count(line, lit(pattern))

    def has_frequent_breaks(marks: str, pattern: str) -> Column:
        """Check for the marks first: few lines have any, and it is cheaper than the regex."""
        return reduce(or_, map(line.contains, marks)) & bind(
            count_matches(pattern),
            lambda breaks: (breaks > 1)
            & (count_matches(WORD_PATTERN) < rules.min_words_per_break * (breaks + 1)),
        )

    def classify(length: Column) -> Column:
        is_short = length < rules.fragment_length
        is_menu_label = is_short & line.rlike(rf"(?i)^\W*({'|'.join(MENU_LABELS)})\W*$")
        has_boilerplate = line.rlike(rf"(?i)\b({'|'.join(BOILERPLATE_PHRASES)})\b")
        is_repetitive = bind(
            count_matches(REPEATED_WORD_PATTERN),
            lambda repeats: (repeats > 2) & (2 * repeats > count_matches(WORD_PATTERN)),
        )
        is_fragment = is_short & ~line.rlike(
            f"{SENTENCE_END_PATTERN}{CLOSING_PUNCTUATION_PATTERN}$"
        )
        is_symbol_heavy = count_matches(SYMBOL_PATTERN) * 100.0 > length * float(
            rules.max_symbol_percent
        )
        return (
            when(~line.rlike(WORD_PATTERN), None)
            .when(
                is_menu_label | has_frequent_breaks(MENU_MARKS, MENU_SEPARATOR_PATTERN),
                "navigation",
            )
            .when((length <= rules.boilerplate_length) & has_boilerplate, "boilerplate")
            .when(is_repetitive, "boilerplate")
            .when(is_fragment | ~line.rlike(SENTENCE_END_PATTERN), "punctuation")
            .when(
                is_symbol_heavy | has_frequent_breaks(EMPHASIS_MARKS, EMPHASIS_PATTERN),
                "punctuation",
            )
        )

    return bind(F.length(line), classify)


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Clean each document and compute its quality metrics, returning one row per input row.

    Metrics on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier one), ``n_repeat_words`` and ``base_failed``, which
    is true if the text has too few words or is too repetitive. Cleaning results: ``clean_text``,
    ``removed_by`` (the rule each removed line violated) and ``lost_share`` (the fraction of
    characters removed). A document is ``kept`` unless it fails the base checks or loses more than
    the rules allow; a document exactly at a threshold is kept.
    A null text is treated as empty. Texts are never truncated, other columns are ignored, and empty
    input returns an empty result.
    """

    def label_line(line: Column) -> Column:
        return struct(line.alias("line"), get_violated_rule(line, rules).alias("rule"))

    def count_chars(parts: Column | str) -> Column:
        return F.length(array_join(parts, "")).cast("bigint")

    non_blank_lines = F.filter("lines.line", lambda line: line.rlike(WORD_PATTERN))
    duplicate_count = bind(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )
    removed_lines = F.filter("lines", lambda line: line["rule"].isNotNull())
    valid_lines = F.filter("lines", lambda line: line["rule"].isNull())
    metrics = (
        select_texts(documents)
        .withColumns(
            {
                "words": split_words("text"),
                "lines": transform(split("text", "\n"), label_line),
            }
        )
        .select(
            "doc_id",
            size("words").cast("bigint").alias("n_words"),
            count_chars("words").alias("word_chars"),
            regexp_count("text", lit(SYMBOL_PATTERN)).cast("bigint").alias("n_symbols"),
            duplicate_count.cast("bigint").alias("n_dup_lines"),
            bind(col("words"), _count_repeated_ngram_words).alias("n_repeat_words"),
            count_chars(removed_lines["line"]).alias("lost"),
            count_chars("lines.line").alias("total"),
            removed_lines["rule"].alias("removed_by"),
            array_join(valid_lines["line"], "\n").alias("clean_text"),
        )
    )
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    within_loss_limit = 100 * col("lost") <= rules.max_lost_percent * col("total")
    return metrics.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & within_loss_limit).alias("kept"),
        expr("lost / greatest(total, 1) AS lost_share"),
        "removed_by",
        "clean_text",
    )


def _count_repeated_ngram_words(all_words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    A cheap hash check rules out most texts. For the rest, the n-grams themselves are sorted so that
    duplicates become adjacent.
    """
    starts = sequence(lit(1), size(all_words) - (REPEAT_NGRAM_SIZE - 1))

    def get_ngram(start: Column) -> Column:
        return array_join(F.slice(all_words, start, REPEAT_NGRAM_SIZE), " ")

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            neighbours = (
                get(sorted_entries, index + step)["window"] for step in (-1, 1)
            )
            return entry["window"].isin(*neighbours)

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(
                start - get(duplicate_starts, index - 1), lit(REPEAT_NGRAM_SIZE)
            )

        return aggregate(
            transform(duplicate_starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    def hash_ngram(start: Column) -> Column:
        return xxhash64(
            *(
                get(all_words, start + (offset - 1))
                for offset in range(REPEAT_NGRAM_SIZE)
            )
        )

    hashes = transform(starts, hash_ngram)
    entries = transform(
        starts,
        lambda start: struct(get_ngram(start).alias("window"), start.alias("start")),
    )
    return (
        when(size(all_words) <= REPEAT_NGRAM_SIZE, 0)
        .when(size(array_distinct(hashes)) == size(starts), 0)
        .otherwise(
            bind(bind(sort_array(entries), find_duplicate_starts), count_covered_words)
        )
        .cast("bigint")
    )
