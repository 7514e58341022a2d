"""Test near-duplicate grouping against an all-pairs comparison, and SuperMinHash against its definition."""

from fractions import Fraction
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from pitchlake.llm import near_duplicates, superminhash
from pitchlake.llm.arrays import sizes_to_offsets
from pitchlake.llm.near_duplicates import group_near_duplicates
from pitchlake.llm.superminhash import SIGNATURE_SIZE, compute_signatures
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
    find_connected_components,
)


def brute_force_near_duplicates(
    texts: list, width: int, threshold: Fraction
) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(w[start : start + width])
            for start in range(max(len(w) - width, 0) + 1)
            if w
        }
        for w in tokenized
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    ]
    groups = find_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in groups.items()
    ]


@pytest.fixture(scope="module")
def texts() -> list:
    """Build near duplicates, an overlap chain, boilerplate and exact ties, many just above or below the threshold."""
    rng = Random(3)
    original = generate_text(rng, 150)
    boilerplate = generate_text(rng, 80)
    chain = generate_text(rng, 500).split()
    tie = generate_text(rng, 43)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["Two Words", "two  words", "É", "é"],
        *[original] * 20,
        *(replace_random_words(rng, original, rng.randrange(1, 8)) for _ in range(80)),
        *(
            f"{boilerplate} {generate_text(rng, rng.randrange(4, 30))}"
            for _ in range(100)
        ),
        *(" ".join(chain[start : start + 100]) for start in range(0, 400, 9)),
        tie,
        f"{tie} {generate_text(rng, 10)}",
        f"{generate_text(rng, 11)} {tie}",
        (long_text := generate_text(rng, 20_000)),
        replace_random_words(rng, long_text, 300),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold"), [(4, "0.8"), (5, "0.8"), (2, "0.6"), (3, "1")]
)
def test_groups_match_brute_force(spark, texts, width, threshold):
    groups = group_near_duplicates(
        make_documents(spark, texts), width, float(threshold)
    )
    assert values(groups) == brute_force_near_duplicates(
        texts, width, Fraction(threshold)
    )


def test_prefix_filter_recovers_pairs_missed_by_leader_comparison(spark, texts):
    def lossy_verify(pairs, *args, verify=near_duplicates._verify):
        is_leader_pass = "among_others" in pairs.columns
        return verify(
            pairs.filter("NOT among_others OR b % 4 = 0") if is_leader_pass else pairs,
            *args,
        )

    with patch.multiple(near_duplicates, _verify=lossy_verify, _TILE_ROWS=7):
        assert values(
            group_near_duplicates(make_documents(spark, texts), 4)
        ) == brute_force_near_duplicates(texts, 4, Fraction(4, 5))


def test_large_buckets_require_few_comparisons(spark):
    rng = Random(4)
    original = generate_text(rng, 150)
    boilerplate = generate_text(rng, 100)
    texts = [
        *(replace_random_words(rng, original, 1) for _ in range(800)),
        *(f"{boilerplate} {generate_text(rng, 16)}" for _ in range(800)),
    ]
    comparison_counts = []

    def counting_verify(pairs, *args, verify=near_duplicates._verify):
        comparison_counts.append(pairs.distinct().count())
        return verify(pairs, *args)

    with patch.object(near_duplicates, "_verify", counting_verify):
        assert (
            group_near_duplicates(make_documents(spark, texts)).filter("kept").count()
            == 801
        )
    assert sum(comparison_counts) < 5 * len(texts)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    groups = group_near_duplicates(make_documents(spark, ["a b"] * 4, [None, 5, 5, 6]))
    assert values(groups) == [(5, 1, 5, True), (6, 1, 5, False)]
    assert group_near_duplicates(make_documents(spark, [])).isEmpty()


def test_early_termination_matches_full_permutation_signatures():
    sizes = [1, 0, 3, 40, 900]
    elements = np.random.default_rng(0).integers(
        2**64, size=sum(sizes), dtype=np.uint64
    )
    offsets = sizes_to_offsets(sizes)
    permutations = np.tile(np.arange(SIGNATURE_SIZE), (len(elements), 1))
    rows = np.arange(len(elements))
    hash_values = np.zeros(permutations.shape, np.uint64)
    for rank in range(SIGNATURE_SIZE):
        drawn_values, swap_indices = superminhash._draw_value_and_swap(elements, rank)
        permutations[rows, rank], permutations[rows, swap_indices] = (
            permutations[rows, swap_indices],
            permutations[rows, rank],
        )
        hash_values[rows, permutations[:, rank]] = drawn_values
    expected = [
        hash_values[start:stop].min(axis=0, initial=2**64 - 1)
        for start, stop in zip(offsets, offsets[1:])
    ]
    assert np.array_equal(compute_signatures(elements, offsets), expected)


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(2**64, size=(2_000, 60), dtype=np.uint64)
    first, second = (
        compute_signatures(sets.ravel(), np.arange(2_001) * 45)
        for sets in (unions[:, :45], unions[:, 15:])
    )
    estimates = (first == second).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.65 * 0.25 / SIGNATURE_SIZE
