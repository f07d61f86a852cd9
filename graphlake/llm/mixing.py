"""Source mixing to target weights, using balanced sampling with the cube method.

If a source's target is 2.3 times its size, every document is included twice, and a third time with
probability 0.3. The cube method samples those extra copies so that each source matches its expected
word and document counts almost exactly. To scale to any source size, the flight phase runs on small
blocks. Undecided rows are regrouped into fewer blocks until one remains for the landing phase.
"""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from graphlake.llm import cube
from graphlake.llm.corpus import WORD_PATTERN, deterministic_rand, row_key, select_texts
from graphlake.operators.frames import union_all
from graphlake.operators.joins import lookup_join
from graphlake.operators.ordering import with_position
from graphlake.storage.scratch import materialize, store

MAX_EPOCHS = 3
BLOCK_DOCUMENTS = 1000
# Maximum number of copies of a row that one task writes at a time. Does not affect results.
COPIES_PER_RUN = 1000

# Takes a DataFrame with one row per ``source`` and adds a ``weight`` column.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source by name."""
    if min([*weights.values(), default_weight]) < 0:
        raise ValueError("A source's weight cannot be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [when(col("source").eqNullSafe(name), w) for name, w in weights.items()]
        return sources.withColumn("weight", coalesce(*cases, lit(default_weight)))

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources sorted by name, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_position(sources, ["stratum"])
        index = (col("position") % len(cycle)).cast("int")
        return ranked.withColumn("weight", lit(list(cycle))[index]).drop("position")

    return add_weights


def plan_mix(
    documents: DataFrame,
    weights: WeightFunction,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to sample, deterministically for a given seed.

    The word budget, ``share`` of all words, is split across sources by weight. Each target is
    capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.
    Returns one row per input row with ``doc_id``, ``size`` in words, ``source_size``, the source's
    ``target``, the words ``taken``, ``copies`` and ``source``.
    A null source is treated as a separate source, a null text has size 0, and duplicate rows are
    each sampled. Texts are never truncated, other columns are ignored, and empty input returns an
    empty result.
    """
    return _build_mix_plan(documents, weights, share, max_epochs, seed).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def mix(
    documents: DataFrame,
    weights: WeightFunction,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row as many times as :func:`plan_mix` specifies, preserving its ``doc_id``.

    Among rows with the same id, text and source, an arbitrary one is used for all copies.
    """
    plan = _build_mix_plan(documents, weights, share, max_epochs, seed).where(
        "copies > 0"
    )
    copy_counts = store(
        plan.groupBy("stratum", "key").agg(F.sum("copies").alias("copies")),
        crowds=count_if(col("copies") > COPIES_PER_RUN),
    )
    rows = documents.select(
        _stratum_key().alias("stratum"),
        row_key().alias("key"),
        struct("*").alias("row"),
    )
    sampled = rows.dropDuplicates(["stratum", "key"]).join(
        copy_counts.frame, ["stratum", "key"]
    )
    if copy_counts.metrics["crowds"]:
        sampled = _explode_copies(sampled)
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _explode_copies(sampled: DataFrame) -> DataFrame:
    """Split large ``copies`` counts into bounded chunks and repartition them to avoid skew."""
    num_partitions = int(sampled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        sampled.selectExpr(
            "*", f"explode(sequence(0, copies - 1, {COPIES_PER_RUN})) AS before"
        )
        .withColumn("copies", expr(f"least(copies - before, {COPIES_PER_RUN})"))
        .repartition(num_partitions, "key", "before")
    )


def _stratum_key() -> Column:
    """Return a non-null key for the source that sorts a null source last."""
    return coalesce(concat(lit("0"), col("source")), lit("1"))


def _build_mix_plan(
    documents: DataFrame,
    weights: WeightFunction,
    share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    texts = select_texts(
        documents, "source", _stratum_key().alias("stratum"), row_key().alias("key")
    )
    word_count = regexp_count("text", lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = store(
        texts.withColumn("size", word_count).drop("text"), words=F.sum("size")
    )
    totals = doc_sizes.frame.groupBy("stratum", "source").agg(
        F.sum("size").alias("source_size"),
        ceil(count("*") / BLOCK_DOCUMENTS).alias("blocks"),
    )
    budget = share * (doc_sizes.metrics["words"] or 0)
    sources = _with_word_targets(
        materialize(weights(materialize(totals))), budget, max_epochs
    )

    epochs = expr(f"least(target / greatest(source_size, 1), {max_epochs})")
    units = lookup_join(
        doc_sizes.frame, sources.drop("source", "weight"), ["stratum"]
    ).withColumns(
        {
            "copies": floor(epochs),
            "chance": epochs - floor(epochs),
            "draw": deterministic_rand("key", lit(seed)),
        }
    )
    return _balanced_sample(units).withColumn("copies", expr("copies + bigint(chance)"))


def _with_word_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's word ``target`` by water-filling.

    The words per unit of weight increase until the uncapped sources use the remaining budget.
    """
    cap = col("source_size") * max_epochs
    weight = col("weight").cast("double")
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * level >= cap
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * level, cap))
        level = max(level, (budget - (capped_words or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def _balanced_sample(units: DataFrame) -> DataFrame:
    """Resolve every ``chance`` to 0 or 1. ``blocks`` is each source's initial block count."""
    is_undecided = expr("chance > 0 AND chance < 1")
    decided = [units.where(~is_undecided)]
    while True:
        block = pmod(xxhash64("draw", "blocks"), col("blocks"))
        blocks = (
            units.where(is_undecided)
            .withColumn("block", block)
            .groupBy("stratum", "block")
        )
        flight_result = store(
            blocks.applyInArrow(_run_flight_phase, units.schema),
            open=count_if(is_undecided),
        )
        decided.append(flight_result.frame.where(~is_undecided))
        if not flight_result.metrics["open"]:
            return union_all(decided)
        next_num_blocks = ceil(col("blocks") * cube.NUM_CONSTRAINTS / BLOCK_DOCUMENTS)
        units = flight_result.frame.withColumn("blocks", next_num_blocks)


def _run_flight_phase(block: pa.Table) -> pa.Table:
    block = block.sort_by(
        [("size", "descending"), ("key", "ascending"), ("chance", "ascending")]
    )
    sizes = block["size"].to_numpy()
    probabilities = cube.run_flight_phase(
        block["chance"].to_numpy(), sizes, block["draw"].to_numpy()
    )
    if block["blocks"][0].as_py() == 1:
        probabilities = cube.run_landing_phase(probabilities, sizes)
    return block.drop_columns(["block", "chance"]).append_column(
        "chance", [probabilities]
    )
