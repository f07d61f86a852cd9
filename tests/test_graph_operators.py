"""Test the graph operators against brute-force results on deep and cyclic graphs."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from graphlake.operators import pointers, rollup, traversal
from graphlake.operators.blocks import BlockedGraph
from graphlake.operators.communities import detect_bipartite_communities
from graphlake.operators.components import connected_components
from graphlake.operators.pagerank import page_rank
from graphlake.storage.scratch import store
from tests.builders import digest
from tests.comparing import rows

EDGES_SCHEMA = "src string, dst string"


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def passes(monkeypatch):
    """Count a module's loop iterations by spying on `store`, which it calls once per iteration."""
    call_counts = Counter()

    def spy_on_store(module):
        def counting_store(*args, **kwargs):
            call_counts[module] += 1
            return store(*args, **kwargs)

        monkeypatch.setattr(module, "store", counting_store)
        return lambda: call_counts[module]

    return spy_on_store


def make_random_edges(seed: int, nodes: int, count: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (f"n{rng.randrange(nodes)}", f"n{rng.randrange(nodes)}") for _ in range(count)
    ]


def build_adjacency_list(edges) -> dict[str, list[str]]:
    successors = defaultdict(list)
    for src, dst in edges:
        successors[src].append(dst)
    return successors


def compute_bfs_distances(edges, sources) -> dict[str, int]:
    successors = build_adjacency_list(edges)
    distances = dict.fromkeys(sources, 0)
    queue = list(sources)
    for node in queue:
        for successor in successors[node]:
            if successor not in distances:
                distances[successor] = distances[node] + 1
                queue.append(successor)
    return distances


def make_forest_with_cycles() -> dict[str, str | None]:
    """Build a chain with leaves, an isolated node, a self-loop and a 3-cycle with a tail."""
    chain = {f"n{n}": f"n{n - 1}" if n else None for n in range(17)}
    leaves = {f"t{n}": f"n{n}" for n in range(0, 17, 3)}
    return (
        chain
        | leaves
        | {"lone": None, "self": "self", "a": "b", "b": "c", "c": "a", "tail": "a"}
    )


def trace_path(node: str, next_by_node: dict) -> list[str] | None:
    path = [node]
    while next_by_node[path[-1]] is not None:
        if next_by_node[path[-1]] in path:
            return None
        path.append(next_by_node[path[-1]])
    return path


def test_follow_pointers(frame, either_size):
    next_by_node = make_forest_with_cycles()
    input_df = frame(
        [(n, dst, n) for n, dst in next_by_node.items()],
        "node string, next string, payload string",
    )
    paths = {node: trace_path(node, next_by_node) for node in sorted(next_by_node)}
    expected = [
        (n, len(path) - 1, path[-1]) if path else (n, None, None)
        for n, path in paths.items()
    ]
    assert rows(pointers.follow_pointers(input_df)) == expected


def test_follow_pointers_resolves_long_chain_in_few_iterations(spark, passes):
    get_iteration_count = passes(pointers)
    chain_df = spark.range(20_000).selectExpr(
        "id AS node", "nullif(id - 1, -1) AS next", "id AS payload"
    )
    assert rows(pointers.follow_pointers(chain_df)) == [
        (n, n, 0) for n in range(20_000)
    ]
    assert get_iteration_count() <= 6


def test_longest_chains(frame, either_size):
    next_by_node = make_forest_with_cycles()
    farthest = {node: (0, node) for node in next_by_node}
    for start in next_by_node:
        for height, node in enumerate(trace_path(start, next_by_node) or []):
            farthest[node] = max(farthest[node], (height, start))
    result_df = pointers.longest_chains(
        frame(next_by_node.items(), "node string, next string")
    )
    assert rows(result_df) == sorted(
        (node, chain, height) for node, (height, chain) in farthest.items()
    )


@pytest.mark.parametrize(
    "operator", [pointers.follow_pointers, pointers.longest_chains]
)
def test_long_chain_does_not_rematerialize_short_chains(
    frame, as_if_large, scratch_sizes, operator
):
    chains = [
        [digest((chain_id, n)) for n in range(2 if chain_id else 70)]
        for chain_id in range(2000)
    ]
    input_rows = [
        (node, dst, node) for chain in chains for node, dst in pairwise([*chain, None])
    ]
    result_df = operator(frame(input_rows, "node string, next string, payload string"))
    positions = [(node, n, chain) for chain in chains for n, node in enumerate(chain)]
    if operator is pointers.follow_pointers:
        expected = [
            (node, len(chain) - 1 - n, chain[-1]) for node, n, chain in positions
        ]
    else:
        expected = [(node, chain[0], n) for node, n, chain in positions]
    assert rows(result_df) == sorted(expected)
    assert 0 < sum(scratch_sizes) < 300 * len(input_rows)


def test_propagate_min_handles_each_label_independently(frame, either_size):
    edges = make_random_edges(seed=1, nodes=40, count=100)
    seeds_df = frame(
        [("a", "n0", 0), ("b", "n1", 0), ("b", "n2", 0)],
        "label string, node string, value int",
    )
    result_df = traversal.propagate_min(
        seeds_df, frame(edges, EDGES_SCHEMA), col("value") + 1
    )
    expected = {
        "a": compute_bfs_distances(edges, ["n0"]),
        "b": compute_bfs_distances(edges, ["n1", "n2"]),
    }
    assert rows(result_df) == sorted(
        (k, *item) for k in expected for item in expected[k].items()
    )


def test_propagate_min_handles_small_frontier_cycling_back_to_seed(frame, as_if_large):
    edges = [("top", f"n{n}") for n in range(60)] + [
        *pairwise(["n0", "x", "y", "z", "top"])
    ]
    seeds_df = frame([("top", 0)], "node string, value int")
    result_df = traversal.propagate_min(
        seeds_df, frame(edges, EDGES_SCHEMA), col("value") + 1
    )
    assert dict(rows(result_df)) == compute_bfs_distances(edges, ["top"])


def test_longest_paths_across_blocks(frame, as_if_large):
    rng = random.Random(2)
    names = [f"n{n}" for n in range(64)]
    edges = [
        (names[n], names[rng.randrange(max(0, n - 9), n)]) for n in [*range(1, 64)] * 2
    ]
    edges += [("a", "b"), ("b", "a"), ("above", "a"), ("above", "n5")]
    layout = [(name, "n0", depth) for depth, name in enumerate(names)]
    layout += [(name, "", None) for name in ("a", "b", "above", "lone")]
    graph = BlockedGraph(
        frame(layout, "node string, root string, depth int"), frame(edges, EDGES_SCHEMA)
    )
    successors = build_adjacency_list(edges)
    expected = {"lone": 1}
    for name in names:
        expected[name] = 1 + max((expected[dst] for dst in successors[name]), default=0)
    assert rows(graph.longest_paths()) == sorted(expected.items())


def test_dense_subgraph_is_split_into_more_blocks(frame, as_if_large):
    names = [f"n{n}" for n in range(100)]
    edges = [
        *pairwise(names),
        *((src, dst) for src in names[:20] for dst in names[-15:]),
    ]
    layout = [(name, "n0", depth) for depth, name in enumerate(names)]
    graph = BlockedGraph(
        frame(layout, "node string, root string, depth int"), frame(edges, EDGES_SCHEMA)
    )
    block_sizes = [size for _, size in rows(graph._edges.groupBy("block").count())]
    assert sum(block_sizes) == len(edges) and max(block_sizes) <= 50


@pytest.mark.parametrize("shape", ["random", "zigzag"])
def test_connected_components(frame, shape):
    edges = make_random_edges(seed=3, nodes=120, count=90)
    if shape == "zigzag":
        names = random.Random(4).sample([f"n{n}" for n in range(200)], 200)
        edges = [
            pair if n % 2 else pair[::-1] for n, pair in enumerate(pairwise(names))
        ]
    component_by_node = dict(rows(connected_components(frame(edges, EDGES_SCHEMA))))
    undirected_edges = edges + [edge[::-1] for edge in edges]
    assert set(component_by_node) == {src for src, _ in undirected_edges}
    for node, component in component_by_node.items():
        assert {
            other
            for other in component_by_node
            if component_by_node[other] == component
        } == set(compute_bfs_distances(undirected_edges, [node]))


def test_roll_up_counts_shared_subtrees_once_per_reference(frame, either_size):
    edges = [
        ("top", "a"),
        ("top", "a"),
        ("top", "b"),
        ("a", "c"),
        ("b", "c"),
        ("c", "unknown"),
    ]
    edges += [("x", "y"), ("y", "x"), ("above", "x"), ("above", "c")]
    node_values = [(name, 1) for name in ("top", "a", "b", "x", "y", "above")] + [
        ("c", 10)
    ]
    totals_df = rollup.roll_up(
        frame(node_values, "node string, n bigint"), frame(edges, EDGES_SCHEMA)
    )
    acyclic_totals = [("a", 11, 2), ("b", 11, 2), ("c", 10, 1), ("top", 34, 3)]
    assert set(rows(totals_df)) == {
        *acyclic_totals,
        *((name, None, None) for name in ("above", "x", "y")),
    }


def test_roll_up_of_deep_doubling_tree_overflows_to_null_in_few_iterations(
    frame, passes
):
    get_iteration_count = passes(rollup)
    names = [f"n{n:03}" for n in range(100)]
    node_values_df = frame(
        [(name, int(name == "n000"), 0) for name in names],
        "node string, n bigint, none bigint",
    )
    totals_df = rollup.roll_up(
        node_values_df,
        frame([pair[::-1] for pair in pairwise(names)] * 2, EDGES_SCHEMA),
    )
    expected = [
        (name, 2**n if n < 63 else None, 0, n + 1) for n, name in enumerate(names)
    ]
    assert rows(totals_df) == expected
    assert get_iteration_count() <= 9


def test_page_rank_matches_power_iteration(frame, as_if_large):
    edges = (
        make_random_edges(seed=5, nodes=30, count=45)
        + [("hub", f"n{n}") for n in range(20)] * 2
    )
    names = sorted({name for edge in edges for name in edge} | {"lone"})
    transition_matrix = np.array(
        [[(src, dst) in edges for dst in names] for src in names], float
    )
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.full(len(names), 1 / len(names))
    for _ in range(3):
        scores = 0.15 / len(names) + 0.85 * scores @ transition_matrix
    actual = dict(
        rows(page_rank(frame([*edges, ("lone", None)], EDGES_SCHEMA), iterations=3))
    )
    assert actual == pytest.approx(dict(zip(names, scores, strict=True)), rel=1e-12)


def test_community_detection_recovers_planted_communities(frame):
    rng = random.Random(6)
    edges = {
        (f"{group}-member{member}", f"{group}-tie{tie}")
        for group in "abcd"
        for member in range(15)
        for tie in rng.sample(range(10), 4)
    }
    edges |= {
        (f"{group}-member0", f"{next_group}-tie0")
        for group, next_group in pairwise("abcda")
    }
    assignments = rows(
        detect_bipartite_communities(frame(sorted(edges), "member string, tie string"))
    )
    assert len(assignments) == 60
    assert len({community for _, community in assignments}) == 4
    assert all(member[0] == community[0] for member, community in assignments)
