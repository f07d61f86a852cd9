"""Test approximate queries and models against exact results, baselines and synthetic data."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from graphlake.journal import queries as journal_queries
from graphlake.journal.identities import resolve_identities
from graphlake.model import DATASET_TABLES, KINDS
from graphlake.operators.communities import detect_bipartite_communities
from graphlake.sql import get_statement, with_ctes
from graphlake.studies import estimates, queries
from graphlake.studies.ecosystems import detect_origin_communities
from graphlake.studies.forecast import forecast_visit_changes
from tests.builders import digest, make_revision_row
from tests.comparing import rows, run_sql

VISIT_STATUSES_SCHEMA = DATASET_TABLES["visit_statuses"].schema
START = datetime(2022, 1, 1, tzinfo=UTC)


@pytest.fixture(params=["ordinary", "awkward"])
def data(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def run_exact_query(data: str, sql: str, ctes: str | None = None) -> list[tuple]:
    return rows(run_sql(data, with_ctes(f"-- uses: {ctes}\n{sql}") if ctes else sql))


def approx_within(expected: int, rel_tolerance: float):
    return pytest.approx(expected, rel=rel_tolerance, abs=2)


def test_graph_size(spark, data):
    exact = dict(
        run_exact_query(
            data, "SELECT node_id[7:9], count(*) FROM nodes GROUP BY 1", "nodes"
        )
    )
    exact["nodes"] = sum(exact.values())
    exact["labels"] = run_sql(data, get_statement("graph_label_list")).num_rows
    expected = {item: approx_within(count, 0.03) for item, count in exact.items()}
    assert dict(rows(queries.approx_graph_size(spark, data))) == expected


def test_estimates_on_empty_archive(archive):
    empty = archive()
    assert dict(rows(estimates.estimate_graph_size(empty))) == dict.fromkeys(
        [*KINDS, "nodes", "labels"], 0
    )
    assert not rows(estimates.estimate_most_linked_nodes(empty))
    assert not rows(estimates.estimate_top_names(empty.directory_entries))


def test_top_names(spark, data):
    sql = "SELECT lower(hex(name)), count(DISTINCT target) FROM directory_entries GROUP BY name"
    exact = dict(run_exact_query(data, sql))
    actual = dict(rows(queries.approx_top_file_names(spark, data)))
    assert len(actual) == min(100, len(exact))
    assert actual == {name: approx_within(exact[name], 0.05) for name in actual}
    max_excluded_count = max(
        (exact[name] for name in exact.keys() - actual.keys()), default=0
    )
    assert max_excluded_count <= 1.11 * min(exact[name] for name in actual) + 4


@pytest.mark.parametrize("tracked", [4, 1000])
def test_top_names_ranks_by_distinct_targets_not_row_count(frame, tracked):
    duplicate_rows = [
        (b"copy%d" % name, "same") for name in range(10) for _ in range(50)
    ]
    distinct_rows = [(b"v", f"target{n}") for n in range(20)]
    entries = frame(duplicate_rows + distinct_rows, "name binary, target string")
    assert rows(estimates.estimate_top_names(entries, 1, tracked)) == [(b"v".hex(), 20)]


def test_length_quantiles(spark, data):
    lengths = defaultdict(list)
    for _, status, length in run_exact_query(
        data, "SELECT DISTINCT sha1_git, status, length FROM file_contents"
    ):
        lengths[status].append(length)
    actual = rows(queries.approx_content_length_quantiles(spark, data))
    assert len(actual) == 6 * len(lengths)
    for status, permille, count, length in actual:
        assert count == len(lengths[status]) and length in lengths[status]
        all_lengths = np.array(lengths[status])
        assert (all_lengths < length).sum() <= (permille + 1) / 1000 * count + 1
        assert (all_lengths <= length).sum() >= (permille - 1) / 1000 * count - 1


def test_active_authors(spark, data):
    authors = defaultdict(set)
    for author, date in run_exact_query(
        data, "SELECT author, date AT TIME ZONE 'UTC' FROM revisions"
    ):
        if author and date and datetime(1970, 1, 1) < date < datetime(2025, 1, 1):
            authors[date.year * 12 + date.month].add(author)

    def expected_count(window_months: int, end_month: int):
        return approx_within(
            len(
                set().union(
                    *(authors[m] for m in authors if 0 <= end_month - m < window_months)
                )
            ),
            0.05,
        )

    actual = rows(queries.approx_active_authors(spark, data))
    assert [
        (day.year * 12 + day.month, day.day, *counts) for day, *counts in actual
    ] == [
        (
            month,
            1,
            expected_count(1, month),
            expected_count(12, month),
            expected_count(9999, month),
        )
        for month in sorted(authors)
    ]


def test_most_linked_nodes(spark, data):
    exact = Counter(
        dict(
            run_exact_query(
                data, "SELECT dst, count(*) FROM links GROUP BY dst", "links"
            )
        )
    )
    actual = dict(rows(queries.approx_most_linked_nodes(spark, data)))
    edge_count = exact.total()
    assert (
        set(actual)
        >= {node for node, count in exact.items() if count > edge_count / 1000}
        != set()
    )
    for node, estimate in actual.items():
        assert exact[node] >= edge_count / 2000 >= abs(estimate - exact[node])


def test_rhythm_clusters_beat_peak_hour_baseline(spark, data):
    sql = """
        SELECT DISTINCT id, lower(hex(author)),
            hour((date AT TIME ZONE 'UTC') + to_minutes(date_offset))
        FROM revisions WHERE author IS NOT NULL AND date_offset IS NOT NULL AND epoch_us(date) > 0
    """
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for _, author, hour in run_exact_query(data, sql):
        hourly_counts[author][hour] += 1
    actual = rows(queries.author_rhythm_clusters(spark, data))
    expected = [
        (name, n.sum(), n.argmax())
        for name, n in sorted(hourly_counts.items())
        if n.sum() >= 5
    ]
    assert [row[:3] for row in actual] == expected

    profiles = np.array([hourly_counts[name] / count for name, count, _, _ in actual])
    peak_hours, clusters = np.array([row[2:] for row in actual]).T

    def compute_inertia(labels: np.ndarray) -> float:
        return sum(
            profiles[labels == k].var(axis=0).sum() * (labels == k).sum()
            for k in set(labels)
        )

    assert set(clusters) <= {0, 1, 2, 3}
    assert compute_inertia(clusters) <= compute_inertia(peak_hours // 6)


def compute_roc_auc(labeled_scores: list[tuple[bool, float]]) -> float:
    positive_scores, negative_scores = (
        np.array([s for label, s in labeled_scores if label is target])
        for target in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_forecast_beats_last_outcome_baseline_on_held_out_visits(spark, data_root):
    data = str(data_root / "sf0.1")
    sql = """
        SELECT origin, visit, date, snapshot <> snapshot_before AS changed,
            coalesce(lag(changed::DOUBLE) OVER (PARTITION BY origin ORDER BY place), 0.5)
        FROM full_visits QUALIFY place > 1 AND date >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
    """
    baseline = run_exact_query(data, sql, "full_visits")
    actual = rows(queries.visit_change_forecast(spark, data))
    assert [row[:4] for row in actual] == [row[:4] for row in baseline]
    assert all(0 <= row[4] <= 1 for row in actual)
    assert compute_roc_auc([r[3:] for r in actual]) > compute_roc_auc(
        [r[3:] for r in baseline]
    )


def test_forecast_separates_high_and_low_activity_origins(frame):
    rng, visits = random.Random(2), []
    for origin in range(60):
        snapshot, change_rate = 0, rng.choice([0.1, 0.9])
        for visit in range(20):
            snapshot += rng.random() < change_rate
            # Pairs of visits share a timestamp, and every row is duplicated.
            date = START + timedelta(days=60 * (visit // 2))
            visits += [(f"url{origin}", visit, date, "full", str(snapshot), None)] * 2
    held_out = rows(forecast_visit_changes(frame(visits, VISIT_STATUSES_SCHEMA)))
    assert compute_roc_auc([row[3:] for row in held_out]) > 0.85


def test_forecast_has_no_target_leakage(frame):
    rng = random.Random(0)
    history = [
        (
            f"url{origin}",
            visit,
            START + timedelta(days=50 * visit),
            "full",
            rng.choice("ab"),
            None,
        )
        for origin in range(20)
        for visit in range(8)
    ]

    def predict_probabilities(last_snapshot: str) -> list[float]:
        last_visits = [
            (f"url{n}", 9, START + timedelta(days=500), "full", last_snapshot, None)
            for n in range(20)
        ]
        return [
            row[4]
            for row in rows(
                forecast_visit_changes(
                    frame(history + last_visits, VISIT_STATUSES_SCHEMA)
                )
            )
        ]

    assert predict_probabilities("a") == pytest.approx(predict_probabilities("b"))


def test_forecast_without_training_data(frame):
    visits = [
        ("url", n, START + timedelta(days=900 + n), "full", str(n), None)
        for n in range(3)
    ]
    first, second = (
        row[4]
        for row in rows(forecast_visit_changes(frame(visits, VISIT_STATUSES_SCHEMA)))
    )
    assert first == 0.5 < second < 1


# Synthetic authors, with one list of aliases per person.
AUTHOR_ALIAS_GROUPS = [
    [
        b"Ren\xc3\xa9e Ashgrove <renee@one.example>",
        b"Ren\xe9e  Ashgrove <RENEE@ONE.EXAMPLE> ",
        b"Ashgrove, Renee <renee@two.example>",
        b"ra <renee@two.example>",
        b"renee@one.example",
        b"Renee Ashgrove <me@laptop.invalid>",
        b"Rene\xcc\x81e Ashgrove",
    ],
    [b"Kim Tallow <kim1@one.example>", b"kim <kim1@one.example>"],
    [b"Kim Tallow <ktallow@three.example>"],
    [
        b"%s Wren <wren@seven.example>" % name
        for name in (b"Alexandra", b"Alex", b"A.", b"Sasha")
    ],
    [b"Noor Vale <x42@eight.example>", b"Noor Q. Vale <x42@eight.example>"],
    [b"Ola Birch <root@localhost>", b"ola birch"],
    [b"Uma Fenn <root@localhost>"],
    [b"Ivo Marsh <noreply@hub.example>"],
    [b"Eda Quill <noreply@hub.example>"],
    *(
        [b"Member %s <team@four.example>" % name]
        for name in (b"One", b"Two", b"Three", b"Four")
    ),
    [b"Your Name <first@five.example>"],
    [b"Your Name <first@six.example>"],
    [b""],
    [b"<>"],
]


def test_resolve_identities_groups_aliases_by_person(frame, folder):
    persons = [
        (hashlib.sha256(name).digest(), name)
        for aliases in AUTHOR_ALIAS_GROUPS
        for name in aliases
    ]
    resolved = rows(
        resolve_identities(
            frame(persons, "sha256_fullname binary, fullname binary"), folder
        )
    )
    assert {name: (identity, count) for _, name, identity, count, *_ in resolved} == {
        name: (min(hashlib.sha256(alias).digest() for alias in aliases), len(aliases))
        for aliases in AUTHOR_ALIAS_GROUPS
        for name in aliases
    }


def test_each_journal_person_resolves_to_one_identity(spark, data_root):
    data = str(data_root / "sf0.1")
    resolved = rows(journal_queries.person_identity_groups(spark, data))
    assert [row[:2] for row in resolved] == rows(
        run_sql(data, get_statement("export_persons"))
    )
    group_sizes = Counter(identity for _, _, identity, *_ in resolved)
    assert all(count == group_sizes[identity] for _, _, identity, count, *_ in resolved)
    assert 1 < max(group_sizes.values()) < 10


def test_communities_group_by_shared_contributors_ignoring_bots(archive):
    rng, tables = random.Random(1), defaultdict(list)

    def add_origin(url: str, snapshot: str, authors: list[str]) -> None:
        tables["visit_statuses"].append(
            (url, 1, START, "full", digest(snapshot), "git")
        )
        for author in authors:
            commit = digest((url, author))
            tables["snapshot_branches"].append(
                (digest(snapshot), author.encode(), commit, "revision")
            )
            tables["revisions"].append(
                make_revision_row(commit, author=author.encode())
            )

    for url in (f"{group}{number:02}" for group in "abc" for number in range(15)):
        add_origin(
            url, url, ["bot", *(f"{url[0]}-dev{n}" for n in rng.sample(range(8), 3))]
        )
    add_origin("a-mirror", "a00", [])
    add_origin("own-author", "own-author", ["loner"])
    add_origin("empty-one", "empty", [])
    add_origin("empty-two", "empty", [])

    actual = rows(detect_origin_communities(archive(**tables)))
    assert {(origin[0], *rest) for origin, *rest in actual} == {
        ("a", "a-mirror", 16, 4),
        ("b", "b00", 15, 4),
        ("c", "c00", 15, 4),
        ("o", "own-author", 1, 1),
        ("e", "empty-one", 1, 0),
        ("e", "empty-two", 1, 0),
    }


def test_community_detection_broadcast_tables_exclude_member_names(
    frame, scratch_sizes
):
    rng = random.Random(2)
    names = [f"{n // 3}-{rng.randbytes(20_000).hex()}" for n in range(12)]
    edges = [(name, f"{name[0]}-tie{i}") for name in names for i in range(2)]
    actual = rows(
        detect_bipartite_communities(frame(edges, "member string, tie string"))
    )
    max_name_by_group = {name[0]: name for name in sorted(names)}
    assert actual == sorted((name, max_name_by_group[name[0]]) for name in names)
    # Only the input edges, the member ID mapping and the result contain the names.
    assert sum(size > 100_000 for size in scratch_sizes) == 3


def test_language_prediction_is_comparable_to_top_extension_baseline(spark, data_root):
    data = str(data_root / "sf0.1")
    extensions = defaultdict(Counter)
    for origin, path, *_ in run_exact_query(data, get_statement("head_tree_listing")):
        match = re.search(rb"[^/]\.([A-Za-z0-9]+)\Z", bytes.fromhex(path))
        extensions[origin][match[1].lower() if match else b""] += 1
    labeled = run_exact_query(
        data, "SELECT DISTINCT url, lang, site FROM origin_rankings WHERE lang NOT NULL"
    )
    training = {
        (url, lang)
        for url, lang, site in labeled
        if site == "hub" and url in extensions
    }

    def most_common(counts: Counter):
        return min(counts, key=lambda item: (-counts[item], item))

    def predict_baseline(origin: str) -> str:
        top_extension = most_common(extensions[origin])
        matching_labels = [
            label
            for url, label in training
            if most_common(extensions[url]) == top_extension
        ]
        return most_common(Counter(matching_labels or [label for _, label in training]))

    predicted = rows(queries.origin_language_prediction(spark, data))
    unlabeled = sorted(extensions.keys() - dict(training).keys())
    assert [row[:2] for row in predicted] == [
        (url, extensions[url].total()) for url in unlabeled
    ]
    labels = {row[:2] for row in labeled}
    held_out = [(url, lang) for url, _, lang in predicted if url in dict(labels)]
    accuracy = np.mean([pair in labels for pair in held_out])
    assert (
        accuracy
        >= np.mean([(url, predict_baseline(url)) in labels for url, _ in held_out])
        - 0.02
        > 0.5
    )
