"""Test that mixing meets its targets and cube sampling preserves totals and probabilities."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from graphlake.llm import cube, mixing
from tests.comparing import rows

WEIGHTS = mixing.cyclic_weights([5, 2, 1])


def make_corpus(**counts: int) -> list[tuple]:
    rng = random.Random(0)
    sources = [None if name == "none" else name for name in Counter(counts).elements()]
    return [(n, "w " * rng.randint(1, 80), source) for n, source in enumerate(sources)]


def compute_reference_targets(sizes: dict, weights: dict) -> dict:
    targets = {}
    while True:
        uncapped_sources = sizes.keys() - targets.keys()
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, uncapped_sources)
        )
        capped = {
            s: 3 * sizes[s]
            for s in uncapped_sources
            if scale * weights[s] > 3 * sizes[s]
        }
        if not capped:
            return targets | {
                source: scale * weights[source] for source in uncapped_sources
            }
        targets |= capped


def test_sources_meet_capped_targets_regardless_of_partitioning(documents, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", 25)
    input_rows = [
        *make_corpus(B=12, a=700, b=150, é=130, none=60),
        (5000, None, "a"),
        (5001, "", "empty"),
    ]
    input_df = documents(input_rows, "source")
    plan = rows(mixing.plan_mix(input_df, WEIGHTS))
    assert plan == rows(mixing.plan_mix(input_df.repartition(3), WEIGHTS))
    assert [row[:2] for row in plan] == [
        (n, len((text or "").split())) for n, text, _ in input_rows
    ]

    by_source = defaultdict(list)
    for _, *metrics, source in plan:
        by_source[source].append(metrics)
    totals = {
        source: sum(row[0] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    targets = compute_reference_targets(
        totals, {"B": 5, "a": 2, "b": 1, "empty": 5, "é": 2, None: 1}
    )
    for source, source_rows in by_source.items():
        size, source_size, target, sampled_size, copies = np.array(source_rows).T
        epochs = targets[source] / max(totals[source], 1)
        assert set(source_size) == {totals[source]} and target == pytest.approx(
            targets[source]
        )
        assert (sampled_size == size * copies).all() and (
            abs(copies - epochs) < 1
        ).all()
        assert abs(sampled_size.sum() - targets[source]) <= 40
        assert abs(copies.sum() - epochs * len(source_rows)) <= 2


def test_mix_replicates_rows_according_to_plan(documents):
    edge_case_rows = [(1, "same row", "a")] * 3 + [
        (1, "same id", "b"),
        (None, "no id", None),
        (2, None, "b"),
    ]
    input_df = documents(
        [*make_corpus(a=40, b=10, none=5, unwanted=5), *edge_case_rows], "source"
    )
    weights = mixing.named_weights({"a": 1, "b": 1, None: 2})
    planned_copies = Counter()
    for doc_id, *_, copies, source in rows(mixing.plan_mix(input_df, weights)):
        planned_copies[doc_id, source] += copies
    mixed_df = mixing.mix(input_df, weights)
    assert mixed_df.columns == input_df.columns
    assert Counter(rows(mixed_df.select("doc_id", "source"))) == planned_copies
    assert planned_copies[None, None] == 3 and {
        source for _, source in +planned_copies
    } == {"a", "b", None}


def test_heavily_replicated_row_is_spread_across_partitions(documents, monkeypatch):
    monkeypatch.setattr(mixing, "COPIES_PER_RUN", 7)
    input_rows = [*make_corpus(a=20), *[(500, "the same row", "a")] * 400]
    mixed_df = mixing.mix(documents(input_rows, "source"), WEIGHTS, share=2)
    doc_partitions = rows(mixed_df.selectExpr("doc_id", "spark_partition_id()"))
    assert Counter(doc_id for doc_id, _ in doc_partitions) == Counter(
        row[0] for row in input_rows * 2
    )
    assert max(Counter(doc_partitions).values()) < 400


def test_plan_handles_empty_input_and_null_text(documents):
    assert not rows(mixing.plan_mix(documents([], "source"), WEIGHTS))
    null_text_df = documents([(1, None, None)], "source")
    assert rows(mixing.plan_mix(null_text_df, WEIGHTS)) == [(1, 0, 0, 0, 0, 0, None)]


@pytest.mark.parametrize(
    "sizes", [[90, 70, 50, 31, 20, 8, 3, 0], [7] * 8, [10**7, *[7] * 7], [0] * 8]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    rng, sizes = np.random.default_rng(0), np.array(sizes)
    probabilities = rng.uniform(0.1, 0.9, 8)
    trials = np.array(
        [
            cube.run_flight_phase(probabilities, sizes, rng.random(8))
            for _ in range(1000)
        ]
    )
    assert cube.is_undecided(trials).sum(axis=1).max() <= 2
    assert trials.sum(axis=1) == pytest.approx(probabilities.sum())
    assert trials @ sizes == pytest.approx(probabilities @ sizes)
    assert trials.mean(axis=0) == pytest.approx(probabilities, abs=0.06)


def test_sample_stays_balanced_with_outlier_document_size():
    rng = np.random.default_rng(0)
    sizes = np.array([20_000, *range(400, 0, -1)])
    probabilities = np.full(401, 0.5)
    sample = cube.run_landing_phase(
        cube.run_flight_phase(probabilities, sizes, rng.random(401)), sizes
    )
    assert set(sample) == {0, 1} and abs((sample - probabilities) @ sizes) < 50
