"""Compute full-history statistics per origin without materializing (origin, revision) pairs.

Forks share most of their history, so such pairs would far outnumber the revisions. Instead, an
origin's history is represented by one *entry* height per revision chain, and running totals are
computed along each chain. A fully merged side branch is a *merged chain*, and is counted at the
merge commit on its *host* chain. A fork therefore needs only a few entries, regardless of the
length of its history. Mirrors (origins with identical snapshot sets) are traversed only once.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from graphlake.functions.ids import node_id, node_kind
from graphlake.graph.links import HISTORY_TABLES, build_edges
from graphlake.graph.reach import IS_JUMP_EDGE, ReachabilityIndex
from graphlake.operators.frames import union_all
from graphlake.operators.joins import (
    many_to_many_join,
    lookup_join,
    shuffle_lookup_join,
)
from graphlake.operators.ordering import OrderedGroups
from graphlake.sources.tables import Archive
from graphlake.storage.scratch import materialize


class RevisionHistories:
    """The revisions reachable from the seed ``node`` values of each ``history``."""

    def __init__(self, archive: Archive, seeds: DataFrame):
        edges = build_edges(archive, HISTORY_TABLES, with_aliases=False).where(
            "dst_kind <> 'dir'"
        )
        index = ReachabilityIndex(edges)
        merged_chains = materialize(_find_merged_chains(index.jumps))
        reached = index.forward(
            seeds, materialize(_bypass_merged_chains(merged_chains, index.jumps))
        )
        entries = materialize(reached.where(node_kind("chain") == "rev"))
        self._entries = materialize(_drop_redundant_entries(entries, merged_chains))

        self._revisions = materialize(
            _get_revision_positions(archive, index, merged_chains)
        )
        self._first_commits = materialize(
            self._revisions.where("author IS NOT NULL")
            .groupBy("chain", "author")
            .agg(F.max("height").alias("first_height"))
        )

    def lengths(self) -> DataFrame:
        """Return the ``length`` of each non-empty ``history``, including missing revisions."""
        length = "coalesce(revision_count, 0) + missing_count AS length"
        return self._totals.selectExpr("history", length)

    @cached_property
    def _measured_entries(self) -> DataFrame:
        running_totals = self._totals_along_chains()
        return materialize(
            shuffle_lookup_join(
                self._entries, running_totals, ["chain", "height"], "left"
            )
        )

    @cached_property
    def _totals(self) -> DataFrame:
        return materialize(
            self._measured_entries.groupBy("history").agg(
                F.sum("stored").alias("revision_count"),
                # An entry without totals is a single revision that is referenced but not stored.
                expr("sum(coalesce(missing, 1)) AS missing_count"),
                F.min("first").alias("first_commit"),
                F.max("last").alias("last_commit"),
                expr("max(struct(authors, chain, height)) AS main"),
            )
        )

    def _totals_along_chains(self) -> DataFrame:
        """Compute running totals from each chain's oldest revision to each of its heights."""
        agg_funcs = {
            "stored": F.sum,
            "missing": F.sum,
            "authors": F.sum,
            "first": F.min,
            "last": F.max,
        }
        commits = self._revisions.selectExpr(
            "chain",
            "height",
            "stored",
            "1 - stored AS missing",
            "date AS first",
            "date AS last",
        )
        new_authors = self._first_commits.selectExpr(
            "chain", "first_height AS height", "1 AS authors"
        )
        totals_by_height = (
            union_all([commits, new_authors])
            .groupBy("chain", "height", (-col("height")).alias("age"))
            .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        )
        running_aggs = {
            name: (agg_func, col(name)) for name, agg_func in agg_funcs.items()
        }
        oldest_first = OrderedGroups.of(totals_by_height, ["chain"], ["age"])
        return oldest_first.with_running(**running_aggs).rows.drop("age")


class OriginHistories(RevisionHistories):
    """The revisions reachable from each origin through any visit, branch, release or parent.

    ``origins`` maps each ``origin`` to a ``history`` key, which it shares with its mirrors.
    """

    def __init__(self, archive: Archive):
        origin_snapshots = archive.visit_statuses.select(
            "origin", "snapshot"
        ).distinct()
        self.origins = materialize(_compute_history_keys(origin_snapshots))
        seeds = shuffle_lookup_join(
            origin_snapshots.where("snapshot IS NOT NULL"), self.origins, ["origin"]
        ).select("history", node_id("snp", "snapshot").alias("node"))
        super().__init__(archive, materialize(seeds))

    def sizes(self) -> DataFrame:
        """Return stored and missing revision counts, author count and date range per origin."""
        return self.summaries().drop("lineage")

    def summaries(self) -> DataFrame:
        """Return :meth:`sizes` plus each origin's ``lineage``, its chain with the most authors.

        A project and its forks share a lineage, unless a fork's own chain has more authors.
        """
        extra_author_counts = self._further_authors(
            self._measured_entries, self._totals
        )
        totals = self._totals.join(extra_author_counts.hint("merge"), "history", "left")
        return shuffle_lookup_join(
            self.origins, totals, ["history"], "left"
        ).selectExpr(
            "origin",
            "coalesce(revision_count, 0) AS revision_count",
            "coalesce(missing_count, 0) AS missing_count",
            "coalesce(main.authors, 0) + coalesce(further, 0) AS author_count",
            "first_commit",
            "last_commit",
            "IF(main.authors > 0, main.chain, NULL) AS lineage",
        )

    def lineage_ties(self) -> DataFrame:
        """Return (``lineage``, ``tie``) pairs linking lineages to reachable chains and authors.

        A chain's authors are emitted for only one of the lineages that reach it; the others are
        connected to that lineage through the chain. The row count therefore grows with forks plus
        authors rather than their product.
        """
        lineages = self._totals.selectExpr("history", "main.chain AS lineage")
        reached = materialize(
            shuffle_lookup_join(
                self._measured_entries.where("authors > 0"), lineages, ["history"]
            )
            .groupBy("lineage", "chain")
            .agg(F.min("height").alias("height"))
        )
        chain_owners = reached.groupBy("chain").agg(
            expr("min(struct(height, lineage)) AS owner")
        )
        authors = shuffle_lookup_join(self._first_commits, chain_owners, ["chain"])
        authors = authors.where("owner.height <= first_height").select(
            "owner.lineage", "author"
        )
        return reached.selectExpr("lineage", "binary(chain) AS tie").union(
            authors.distinct()
        )

    def _further_authors(self, entries: DataFrame, totals: DataFrame) -> DataFrame:
        """Count each history's authors that are not covered by its ``main`` entry.

        The main entry has the most authors and they are already counted, so only the authors of
        the other entries need to be enumerated.
        """
        other_entries = materialize(
            shuffle_lookup_join(entries, totals.select("history", "main"), ["history"])
            .where("chain <> main.chain")
            .select("history", "chain", "height", "main")
        )
        authors = self._with_authors(other_entries).select(
            "history", "author", "main.chain", "main.height"
        )
        return (
            shuffle_lookup_join(
                materialize(authors.distinct()),
                self._first_commits,
                ["chain", "author"],
                "left",
            )
            .where("first_height IS NULL OR first_height < height")
            .groupBy("history")
            .agg(count("*").alias("further"))
        )

    def _with_authors(self, entries: DataFrame) -> DataFrame:
        return many_to_many_join(entries, self._first_commits, ["chain"]).where(
            "height <= first_height"
        )


def _compute_history_keys(origin_snapshots: DataFrame) -> DataFrame:
    """Fingerprint each origin's snapshot set using 180 bits of the XOR of the snapshot digests."""
    digest = "sha2(snapshot, 256)"
    xor_exprs = (
        f"bit_xor(bigint(conv(substr({digest}, {start}, 15), 16, 10)))"
        for start in (1, 16, 31)
    )
    key = expr(f"unhex(sha1(concat_ws(' ', {', '.join(xor_exprs)}))) AS history")
    return origin_snapshots.groupBy("origin").agg(key)


def _find_merged_chains(jumps: DataFrame) -> DataFrame:
    """Return each ``chain`` whose tip was merged into a ``host`` chain at ``host_height``.

    Chains that are hosts themselves are excluded.
    """
    between_revisions = (node_kind("src") == "rev") & (node_kind("dst") == "rev")
    merges = jumps.where(between_revisions & (col("dst_height") == 0))
    return (
        merges.groupBy(col("dst").alias("chain"))
        .agg(expr("max(struct(src_height AS host_height, src AS host)) AS merge"))
        .join(merges.selectExpr("src AS chain").distinct(), "chain", "anti")
        .select("chain", "merge.*")
    )


def _bypass_merged_chains(merged_chains: DataFrame, jumps: DataFrame) -> DataFrame:
    """Rewrite jump edges so that a merge points directly to its merged chain's destinations."""
    shortcuts = lookup_join(
        jumps, merged_chains.withColumnRenamed("chain", "src"), ["src"]
    ).selectExpr("host AS src", "host_height AS src_height", "dst", "dst_height")
    all_jumps = union_all([jumps, shortcuts.where(IS_JUMP_EDGE)])
    return (
        lookup_join(
            all_jumps, merged_chains.withColumnRenamed("chain", "dst"), ["dst"], "left"
        )
        .where("(src = host AND src_height <= host_height) IS NOT TRUE")
        .select(*jumps.columns)
    )


def _drop_redundant_entries(entries: DataFrame, merged_chains: DataFrame) -> DataFrame:
    """Drop entries into a merged chain when the same history already reaches its merge commit."""
    host_entries = entries.selectExpr(
        "history", "chain AS host", "height AS host_entry"
    )
    merged_entries = materialize(shuffle_lookup_join(entries, merged_chains, ["chain"]))
    redundant = shuffle_lookup_join(merged_entries, host_entries, ["history", "host"])
    redundant = redundant.where("host_entry <= host_height").select("history", "chain")
    return entries.join(redundant.hint("merge"), ["history", "chain"], "anti")


def _get_revision_positions(
    archive: Archive, index: ReachabilityIndex, merged_chains: DataFrame
) -> DataFrame:
    """Return the ``chain`` and ``height`` of every revision, stored or missing.

    A revision on a merged chain gets a second row at the position of the merge commit.
    """
    stored_revisions = archive.revisions.select(
        node_id("rev", "id").alias("node"),
        "author",
        "committer_date",
        lit(1).alias("stored"),
    )
    positions = index.places.join(
        stored_revisions.distinct(), "node", "full"
    ).selectExpr(
        "coalesce(chain, node) AS chain",
        "coalesce(height, 0) AS own_height",
        "coalesce(stored, 0) AS stored",
        "author",
        "committer_date AS date",
    )
    stack_args = "2, chain, own_height, host, host_height"
    return (
        lookup_join(positions, merged_chains, ["chain"], "left")
        .selectExpr(
            f"stack({stack_args}) AS (place, height)", "stored", "author", "date"
        )
        .withColumnRenamed("place", "chain")
        .where("chain IS NOT NULL")
    )
