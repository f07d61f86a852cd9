"""Test SimHash near-duplicate groups against a brute-force pairwise fingerprint comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64

from graphlake.llm import simhash
from graphlake.llm.pigeonring import ALL_BITS, PigeonringScheme, find_hamming_links
from graphlake.llm.union_find import LINK_SCHEMA, find_roots, union_links
from tests.comparing import rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_document_rows,
    generate_text,
    split_words,
)

LONG_TEXT = generate_text("long", 3000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text("huge", 70_000),
    *(f"{LONG_TEXT} {generate_text(n, 2 * n)}" for n in range(12)),
    *(generate_text(n) for n in range(10)),
    *[generate_text("copied")] * 25,
]


def compute_reference_fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(
    values: set[int], max_distance: int
) -> dict[int, set[int]]:
    components = {value: {value} for value in values}
    for left, right in combinations(values, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and left not in components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(documents):
    input_rows = make_document_rows(TEXTS)
    fingerprints = [compute_reference_fingerprint(text) for _, text in input_rows]
    components = find_connected_components(set(fingerprints), 2)
    expected = []
    survivors = set()
    for (doc_id, _), fingerprint in zip(input_rows, fingerprints, strict=True):
        group = [
            row
            for row, other in zip(input_rows, fingerprints, strict=True)
            if other in components[fingerprint]
        ]
        survivor = min(group, key=lambda row: (row[0] is None, row[0]))
        expected.append((doc_id, f"{fingerprint:016x}", survivor[0], len(group)))
        survivors.add(survivor)
    assert max(map(len, components.values())) > 2

    input_df = documents(input_rows)
    assert sorted(rows(simhash.near_duplicate_groups(input_df)), key=str) == sorted(
        expected, key=str
    )
    deduped_df = simhash.drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert sorted(rows(deduped_df.select("doc_id", "text")), key=str) == sorted(
        survivors, key=str
    )


def test_empty_input_returns_no_groups(documents):
    assert not rows(simhash.near_duplicate_groups(documents([])))


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    (expected,) = spark.range(1).select(xxhash64(lit("É b c"))).first()
    assert simhash.compute_simhash("É \tB c\n".encode()) == expected


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_pigeonring_filter_has_no_false_negatives_at_max_distance(max_distance):
    scheme = PigeonringScheme(max_distance)
    bit_flips = combinations([1 << bit for bit in range(64)], max_distance)
    xor_masks = np.array([sum(bits) for bits in bit_flips], np.uint64)
    chain_distances = np.bitwise_count(
        xor_masks[:, None, None] & scheme.chains(ALL_BITS)
    )
    assert (chain_distances <= scheme.budgets).all(axis=2).any(axis=1).all()


def test_splitting_oversized_buckets_preserves_connected_components(frame):
    rng = random.Random(0)
    centre = -rng.getrandbits(63)
    variable_bits = [1 << bit for bit in rng.sample(range(63), 22)]
    cluster = {centre ^ sum(rng.sample(variable_bits, 4)) for _ in range(200)}
    values = cluster | {rng.getrandbits(63) for _ in range(50)}
    links_df = find_hamming_links(
        frame([(v,) for v in values], "fingerprint bigint"), 2, max_bucket_size=12
    )
    expected_roots = {
        value: min(group)
        for value, group in find_connected_components(values, 2).items()
    }
    assert 10 < len({expected_roots[value] for value in cluster}) < 100
    assert dict(rows(find_roots(links_df))) == {
        v: root for v, root in expected_roots.items() if v != root
    }


def test_union_find_resolves_shuffled_path_and_star_graphs(frame):
    path = random.Random(1).sample(range(30), 30)
    links = [(max(pair), min(pair)) for pair in zip(path, path[1:], strict=False)]
    links += [(node, 100) for node in range(101, 200)]
    expected = dict.fromkeys(range(1, 30), 0) | dict.fromkeys(range(101, 200), 100)
    assert dict(rows(union_links(*np.array(links).T))) == expected
    assert dict(rows(find_roots(frame(links, LINK_SCHEMA)))) == expected
