"""Test substring deduplication and its FM-index against brute-force implementations."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlake.llm.fm_index import FMIndex, WaveletTree
from pitchlake.llm.substrings import remove_repeats
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
    split_on_whitespace,
)


def find_duplicate_word_positions(
    texts: dict[int, str | None], window: int
) -> dict[int, set[int]]:
    seen = set()
    duplicate_positions = {doc_id: set() for doc_id in texts}
    for doc_id in sorted(texts):
        words = split_on_whitespace(texts[doc_id])
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                duplicate_positions[doc_id].update(range(start, start + window))
            seen.add(ngram)
    return duplicate_positions


def assert_matches_brute_force(
    spark, texts: list, window: int, hot_anchor_threshold: int
) -> None:
    texts_by_id = dict(
        zip(Random(0).sample(range(-(10**12), 10**12), len(texts)), texts)
    )
    duplicate_positions = find_duplicate_word_positions(texts_by_id, window)
    rows = remove_repeats(
        make_documents(spark, texts, list(texts_by_id)), window, hot_anchor_threshold
    ).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts_by_id)
    for row in rows:
        words, removed = (
            split_on_whitespace(texts_by_id[row.doc_id]),
            duplicate_positions[row.doc_id],
        )
        assert [position for span in row.spans for position in range(*span)] == sorted(
            removed
        )
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert split_on_whitespace(row.text) == [
            word for position, word in enumerate(words) if position not in removed
        ]
        assert removed or row.text == texts_by_id[row.doc_id]


@settings(deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=200))
def test_wavelet_tree_ranks(sequence):
    symbols, positions = np.indices((max(sequence) + 1, len(sequence) + 1)).reshape(
        2, -1
    )
    expected = [
        sum(x < s for x in sequence) + sequence[:p].count(s)
        for s, p in zip(symbols.tolist(), positions)
    ]
    assert (
        WaveletTree(np.array(sequence))
        .sorted_rank(symbols, positions[None])[0]
        .tolist()
        == expected
    )


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=60), st.text("abc", min_size=1, max_size=20))
def test_matching_statistics_of_streamed_text(text, pattern):
    text += "c"
    index = FMIndex(
        np.array([*(ord(letter) - 96 for letter in text), 0]),
        np.zeros(len(text) + 1, int),
        len(pattern),
    )
    stream = np.array([ord(letter) - 96 for letter in pattern])
    ends = np.arange(1, len(pattern) + 1)
    lengths = index.matching_statistics(
        stream, np.ones_like(stream), ends, ends, np.zeros(len(ends), bool), 1
    )
    assert lengths.tolist() == [
        max(n for n in range(end + 1) if pattern[end - n : end] in text) for end in ends
    ]


@pytest.mark.parametrize("crowd", [512, 2], ids=["ordinary_anchors", "crowded_anchors"])
def test_handles_duplicates_shared_passages_and_edge_case_texts(spark, crowd):
    rng = Random(2)
    original = generate_text(rng, 300)
    passage = generate_text(rng, 55)
    below_window = generate_text(rng, 19)
    exact_window = generate_text(rng, 20)
    texts = [
        *EDGE_CASE_TEXTS,
        *[original] * 30,
        original.replace(" ", "\r\n\t "),
        original.upper(),
        *(replace_random_words(rng, original, 6) for _ in range(20)),
        *(
            f"{generate_text(rng, n)} {passage} {generate_text(rng, 30 - n)}"
            for n in range(31)
        ),
        *(
            f"{generate_text(rng, 5)} {shared}"
            for shared in (below_window, below_window, exact_window, exact_window)
        ),
        "la " * 3_000,
        "tick tock " * 21,
        f"{(long_text := generate_text(rng, 150_000))} {long_text[-700:]}",
    ]
    assert_matches_brute_force(spark, texts, 20, crowd)


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 900), (6, 4), (13, 2)])
def test_removes_random_repeats_in_small_vocabulary(spark, window, vocabulary):
    rng = Random(window)
    assert_matches_brute_force(
        spark,
        [generate_text(rng, rng.randrange(60), vocabulary) for _ in range(60)],
        window,
        5,
    )


def test_preserves_remaining_whitespace_and_other_columns(spark):
    deduplicated = remove_repeats(
        make_documents(spark, ["a b c", " x\n\na  b c\ty\n"]), window=3
    )
    assert values(deduplicated, "doc_id", "text", "carried.n_words") == [
        (0, "a b c", "other"),
        (1, " x\n\ny\n", "other"),
    ]


def test_rows_with_same_id_do_not_match_each_other(spark):
    deduplicated = remove_repeats(
        make_documents(spark, ["a b", "a b", "a b", "a b"], [None, 5, 5, 6]), window=2
    )
    assert values(deduplicated, "doc_id", "n_removed") == [(5, 0), (6, 2)]


def test_handles_empty_input(spark):
    assert remove_repeats(make_documents(spark, [])).isEmpty()
