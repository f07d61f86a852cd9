"""Select origins based on external popularity rankings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, row_number

from graphlake.operators.frames import first_per_key, create_local_df
from graphlake.operators.joins import lookup_join
from graphlake.operators.ordering import top_n_per_group
from graphlake.storage.scratch import materialize


@dataclass(frozen=True)
class SelectionRule:
    """A rule that selects a site's top ``count`` URLs with a score of at least ``min_score``."""

    site: str
    count: int
    min_score: int | None = None


# Earlier rules take precedence when several select the same URL.
LANGUAGE_SELECTION_RULES = (
    SelectionRule("lab", 50, min_score=2),
    SelectionRule("registry", 50),
    SelectionRule("distro", 50),
)
LANGUAGE_FALLBACK_RULE = SelectionRule("hub", 200)


def select_popular_by_language(
    rankings: DataFrame,
    visit_statuses: DataFrame,
    rules: Sequence[SelectionRule] = LANGUAGE_SELECTION_RULES,
    fallback_rule: SelectionRule = LANGUAGE_FALLBACK_RULE,
) -> DataFrame:
    """Select popular archived origins per language, with the site and score that selected each.

    After ``rules`` are applied, ``fallback_rule`` adds URLs until a language has
    ``fallback_rule.count`` in total. Unarchived URLs are filtered out last and are not replaced.
    """
    candidates = _apply_selection_rules(
        rankings.where("lang IS NOT NULL"), [*rules, fallback_rule], ["lang"]
    )
    # Each window partition is bounded by the sum of the rules' counts.
    row_num = row_number().over(
        Window.partitionBy("lang").orderBy("precedence", "rank")
    )
    selected = (
        first_per_key(candidates, ["lang", "url"], "precedence")
        .withColumn("place", row_num)
        .where(
            (col("place") <= fallback_rule.count) | (col("site") != fallback_rule.site)
        )
    )
    return _filter_archived_origins(
        selected.select("lang", "url", "site", "score"), visit_statuses
    )


def select_popular_overall(
    rankings: DataFrame, visit_statuses: DataFrame, counts_by_site: Mapping[str, int]
) -> DataFrame:
    """Select each site's top N URLs across all languages, then keep those that are archived."""
    selected = _apply_selection_rules(
        rankings,
        [SelectionRule(site, count) for site, count in counts_by_site.items()],
        [],
    )
    return _filter_archived_origins(selected.select("url").distinct(), visit_statuses)


def _apply_selection_rules(
    rankings: DataFrame, rules: Sequence[SelectionRule], keys: list[str]
) -> DataFrame:
    """Select the top URLs per ``keys`` and site by maximum score, breaking ties by ascending URL."""
    rules_df = create_local_df(
        rankings.sparkSession,
        [
            (rule.site, index, rule.count, rule.min_score)
            for index, rule in enumerate(rules)
        ],
        "site string, precedence int, wanted int, min_score bigint",
    )
    scores = (
        rankings.join(broadcast(rules_df), "site")
        .where("score >= coalesce(min_score, score)")
        .groupBy(*keys, "site", "precedence", "wanted", "url")
        .agg(F.max("score").alias("score"))
    )
    max_count = max(rule.count for rule in rules)
    ranked = top_n_per_group(scores, [*keys, "site"], [desc("score"), "url"], max_count)
    return ranked.where("rank <= wanted")


def _filter_archived_origins(
    selected: DataFrame, visit_statuses: DataFrame
) -> DataFrame:
    selected = materialize(selected)
    visited_urls = visit_statuses.selectExpr("origin AS url")
    return (
        lookup_join(visited_urls, selected, ["url"])
        .select(*selected.columns)
        .distinct()
    )
