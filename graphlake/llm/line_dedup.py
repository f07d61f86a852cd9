"""Corpus-wide removal of exact and near-duplicate lines.

Lines are split on ``\\n`` and compared in lower case with whitespace collapsed. Two lines are
linked if the Jaccard similarity of their character shingles meets a threshold. Each connected
component keeps its first line, ordered by ``doc_id`` (nulls last) and then by position.

Identical lines are deduplicated first. MinHash LSH assigns the distinct lines to buckets, which
are verified in two rounds of exact comparison. The first compares each line with one anchor, which
connects almost every duplicate cluster in linear time. The second covers only buckets that still
span several components, comparing lines outside the largest component with all bucket members.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    sort_array,
    split,
    transform,
    when,
)

from graphlake.llm.corpus import WORD_PATTERN, freeing_shuffles, row_key, select_texts
from graphlake.llm.minhash import (
    MinHashConfig,
    compute_band_keys,
    find_colliding_buckets,
    find_verified_links,
)
from graphlake.llm.union_find import find_roots, with_roots
from graphlake.operators.frames import union_all
from graphlake.operators.joins import lookup_join, prefilter_for_join
from graphlake.storage.scratch import materialize, store

# Enough bits for monotonically_increasing_id() across 16 million partitions.
_ID_BITS = 57


def drop_duplicate_lines(
    documents: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, original ``n_lines`` and ``n_removed`` per document.

    Lines with no words are always kept, and null text is treated as empty. A document is returned
    even if all its lines are removed. Rows with the same id and text produce a single row.
    """
    texts = select_texts(documents, row_key().alias("key"))
    with freeing_shuffles(documents.sparkSession):
        lines = store(_get_distinct_lines(texts), compact=True)
        duplicate_ids = _find_near_duplicate_line_ids(lines.frame, minhash)
        kept_lines = materialize(
            lines.frame.join(duplicate_ids, "line_id", "anti")
            .groupBy(col("first.key").alias("key"))
            .agg(collect_list("first.position").alias("surviving"))
        )
        lines.drop()

    wordless_positions = transform(
        "lines", lambda line, position: when(~line.rlike(WORD_PATTERN), position)
    )
    kept_positions = concat(
        array_compact(wordless_positions), coalesce("surviving", array())
    )
    return (
        texts.dropDuplicates(["key"])
        .join(kept_lines, "key", "left")
        .withColumn("lines", split("text", "\n"))
        .withColumn("staying", sort_array(kept_positions))
        .selectExpr(
            "doc_id",
            r"array_join(transform(staying, position -> lines[position]), '\n') AS text",
            "bigint(size(lines)) AS n_lines",
            "bigint(size(lines) - size(staying)) AS n_removed",
        )
    )


def _get_distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct ``line``, its ``first`` occurrence and an id that is stable once stored.

    More frequent lines get lower ids, which makes them the anchors of their buckets. A frequent
    line is the most likely original, so its variants are more similar to it than to each other.
    """
    id_offset = shiftleft(floor(log2(count("*"))), _ID_BITS)
    occurrence = expr("struct(doc_id IS NULL AS unnamed, doc_id, key, position)")
    return (
        texts.select(
            "doc_id", "key", posexplode(split("text", "\n")).alias("position", "line")
        )
        .where(col("line").rlike(WORD_PATTERN))
        .groupBy("line")
        .agg(F.min(occurrence).alias("first"), id_offset.alias("lead"))
        .select(
            "line",
            "first",
            (monotonically_increasing_id() - col("lead")).alias("line_id"),
        )
    )


def _find_near_duplicate_line_ids(
    lines: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return the ``line_id`` of every line that is not the first in its connected component."""
    members = _get_bucket_members(lines, minhash)
    anchors = materialize(
        members.groupBy("line_id").agg(F.min("anchor").alias("bucket"))
    )
    candidates = materialize(
        prefilter_for_join(lines, anchors, ["line_id"]).join(anchors, "line_id", "semi")
    )

    leaves = anchors.where("line_id <> bucket").withColumn("probes", lit(False))
    hubs = leaves.selectExpr("bucket AS line_id", "bucket", "true AS probes").distinct()
    star_buckets = leaves.union(hubs).withColumn("root", col("line_id"))
    roots = find_roots(find_verified_links(star_buckets, candidates, minhash))

    unresolved = _find_multi_component_buckets(
        with_roots(members.drop("anchor"), roots, "line_id", "root")
    )
    roots = find_roots(
        roots.union(find_verified_links(unresolved, candidates, minhash))
    )

    occurrences = materialize(
        with_roots(candidates.drop("line"), roots, "line_id", "root")
    )
    first_lines = occurrences.groupBy("root").agg(
        min_by("line_id", "first").alias("line_id")
    )
    return occurrences.join(first_lines, "line_id", "anti").select("line_id")


def _get_bucket_members(lines: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return the members of multi-line buckets, with each bucket's minimum id as ``anchor``."""
    band_keys = store(compute_band_keys(lines, minhash))
    entries = band_keys.frame.select("line_id", explode("buckets").alias("bucket"))
    collisions = materialize(
        find_colliding_buckets(band_keys.frame, band_keys.rows * minhash.bands)
    )
    members = materialize(
        lookup_join(
            materialize(prefilter_for_join(entries, collisions, ["bucket"])),
            collisions,
            ["bucket"],
        )
    )
    band_keys.drop()
    anchors = materialize(
        members.groupBy("bucket").agg(F.min("line_id").alias("anchor"))
    )
    return materialize(lookup_join(members, anchors, ["bucket"]))


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, marking those outside the largest as ``probes``."""
    members = materialize(members)
    majority_roots = materialize(
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            expr("min(struct(-count, root)).root AS majority"),
            F.sum("count").alias("size"),
        )
        .where(count("*") > 1)
    )
    merged = _merge_buckets_by_majority(
        materialize(lookup_join(members, majority_roots, ["bucket"]))
    )
    return merged.selectExpr("line_id", "bucket", "root <> majority AS probes", "root")


def _merge_buckets_by_majority(members: DataFrame) -> DataFrame:
    """Merge buckets with the same ``majority``, since a duplicate cluster collides in every band.

    Buckets are left separate if merging would more than double the number of comparisons.
    """
    merged_members = materialize(
        members.groupBy("majority", "line_id", "root").agg(F.sum("size").alias("met"))
    )
    merged_cost = "count_if(root <> majority) * double(count(*))"
    separate_cost = "sum(IF(root <> majority, double(met), 0))"
    costs = merged_members.groupBy("majority").agg(
        expr(f"{merged_cost} > 2 * {separate_cost} AS is_wasteful")
    )
    excluded = materialize(costs.where("is_wasteful"))
    merged = lookup_join(merged_members, excluded, ["majority"], "anti").withColumn(
        "bucket", col("majority")
    )
    return union_all([merged, lookup_join(members, excluded, ["majority"], "semi")])
