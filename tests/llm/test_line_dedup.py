"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np

from graphlake.llm import minhash
from graphlake.llm.line_dedup import drop_duplicate_lines
from graphlake.llm.minhash import MinHashConfig
from tests.comparing import rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    generate_text,
    split_words,
)


def apply_random_edits(line: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), line.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.getrandbits(20)}"
    return " ".join(words)


def shingles(line: str) -> frozenset[str]:
    normalised = " ".join(split_words(line.lower()))
    return frozenset(normalised[i : i + 7] for i in range(max(1, len(normalised) - 6)))


def similarity(one: frozenset, other: frozenset) -> float:
    intersection_size = len(one & other)
    return intersection_size / (len(one) + len(other) - intersection_size)


def brute_force_dedup(input_rows: list[tuple]) -> list[tuple]:
    sorted_rows = sorted(set(input_rows), key=lambda row: (row[0] is None, row[0] or 0))
    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in sorted_rows]
    components = {
        shingles(line): {shingles(line)} for _, lines in doc_lines for line in lines
    }
    for left, right in combinations(components, 2):
        if similarity(left, right) >= 0.8:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    seen, result = set(), []
    for doc_id, lines in doc_lines:
        kept_lines = []
        for line in lines:
            if not split_words(line) or shingles(line) not in seen:
                kept_lines.append(line)
            seen |= components[shingles(line)]
        result.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return result


def test_keeps_one_line_per_connected_component(documents, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_LINES", 8)
    template = generate_text("template", 40)
    chain = [generate_text("chain", 40)]
    for step in range(8):
        chain.append(apply_random_edits(chain[-1], step, 1))
    # Apply one to five edits so that variants fall on both sides of the similarity threshold.
    variants = [apply_random_edits(template, n, 1 + n % 5) for n in range(60)]
    texts = [
        f"{generate_text(n)}\n\nFOOTER  line\n{variant}"
        for n, variant in enumerate(variants)
    ]
    long_text = generate_text("long", 20_000)
    input_rows = make_document_rows(
        [
            *EDGE_CASE_TEXTS,
            *texts,
            *chain[::2],
            *chain[1::2],
            long_text,
            f"{long_text} more",
        ]
    )

    expected = brute_force_dedup(input_rows)
    assert (
        5
        < sum(variant in text for _, text, _, _ in expected for variant in variants)
        < 55
    )
    assert Counter(rows(drop_duplicate_lines(documents(input_rows)))) == Counter(
        expected
    )


def test_empty_input_returns_no_rows(documents):
    assert not rows(drop_duplicate_lines(documents([])))


def test_lsh_bands_match_borderline_pairs_but_not_unrelated_lines():
    lines = [generate_text(n, 40) for n in range(1000)]
    variants = [apply_random_edits(line, n, 2) for n, line in enumerate(lines)]
    scores = np.array(
        list(map(similarity, map(shingles, lines), map(shingles, variants)))
    )
    is_borderline = (scores >= 0.8) & (scores < 0.85)
    line_buckets = MinHashConfig().buckets(lines)
    variant_buckets = MinHashConfig().buckets(variants)
    assert (
        is_borderline.sum() > 300
        and (line_buckets == variant_buckets).any(axis=1)[is_borderline].mean() > 0.995
    )
    assert len(np.unique(line_buckets)) == line_buckets.size


def test_signature_is_independent_of_other_lines_in_batch():
    lines = ["a", "exactly", generate_text(0), "é😀", generate_text(1)]
    unbatched_buckets = [MinHashConfig().buckets([line])[0] for line in lines]
    assert np.array_equal(MinHashConfig().buckets(lines), unbatched_buckets)


def test_shingle_ids_do_not_collide_for_any_character_width():
    # The wider the characters, the fewer of them fit into one integer.
    for alphabet in ("\0a", "aé", "aщ", "a日", "a😀\U0010ffff"):
        rng = random.Random(alphabet)
        lines = ["".join(rng.choices(alphabet, k=90)) for _ in range(6)]
        shingle_ids, offsets = MinHashConfig().shingle_sets(lines)
        id_sets = [set(ids) for ids in np.split(shingle_ids, offsets[1:-1])]
        for i, j in combinations(range(len(lines)), 2):
            expected = similarity(shingles(lines[i]), shingles(lines[j]))
            assert similarity(id_sets[i], id_sets[j]) == expected
