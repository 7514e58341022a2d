"""Tests for benchmark decontamination, checked against brute-force containment over all document-item pairs."""

import re
from fractions import Fraction
from random import Random

import pytest

from pitchlake.llm.decontamination import find_contamination
from pitchlake.operators.relational import create_local_df
from tests.builders import session_settings, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def make_benchmark(spark, items: list[tuple]):
    return with_conflicting_columns(
        create_local_df(spark, items, {"item_id": "bigint", "text": "string"})
    )


def brute_force_overlaps(texts: list, items: list, threshold: Fraction) -> list[tuple]:
    def build_shingles(text: str | None) -> list[set]:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return [
            set(zip(*(words[offset:] for offset in range(width))))
            for width in range(min(len(words), 5) + 1)
        ]

    shingles_by_doc = [set().union(*build_shingles(text)) for text in texts]
    shingles_by_item = [build_shingles(item)[-1] for item in items]
    return [
        (
            doc_id,
            item_id,
            len(item_shingles),
            len(item_shingles & doc_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in enumerate(shingles_by_doc)
        for item_id, item_shingles in enumerate(shingles_by_item)
        if item_shingles
        and len(item_shingles & doc_shingles) >= threshold * len(item_shingles)
    ]


@pytest.mark.parametrize(
    ("threshold", "broadcast_bytes"), [("0.8", 2**23), ("0.5", -1), ("1", 2**23)]
)
def test_contamination_matches_brute_force(spark, threshold, broadcast_bytes):
    rng = Random(15)
    base_items = [
        generate_text(rng, num_words, 10**6)
        for num_words in (1, 3, 5, 6, 14, 20, 37, 68, 300)
    ]
    items = [*base_items, base_items[4], "again and " * 9, None, "", "?!"]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(base_items),
        f"{generate_text(rng, 100_000)} {base_items[5]}",
        "again and again and again and",
    ]
    for item in base_items:
        words = item.split()
        variants = [item, "!\n".join(words).upper(), replace_random_words(rng, item, 1)]
        variants += [
            " ".join(words[: round(len(words) * fraction)])
            for fraction in (0.55, 0.8, 0.83, 0.86, 0.9)
        ]
        texts += [
            f"{generate_text(rng, rng.randrange(200))} ({variant}) {generate_text(rng, 9)}"
            for variant in variants
        ]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        actual_df = find_contamination(
            make_documents(spark, texts),
            make_benchmark(spark, list(enumerate(items))),
            float(threshold),
        )
        assert values(actual_df) == brute_force_overlaps(
            texts, items, Fraction(threshold)
        )


def test_handles_duplicate_rows_and_null_ids(spark):
    docs_df = make_documents(spark, ["a b c"] * 3, [1, 1, None])
    actual_df = find_contamination(
        docs_df, make_benchmark(spark, [(7, "a b"), (7, "a b"), (None, "b c")])
    )
    assert values(actual_df, "doc_id", "item_id") == [(1, 7), (1, None)]


def test_returns_no_matches_when_either_input_is_empty(spark):
    assert find_contamination(
        make_documents(spark, []), make_benchmark(spark, [(1, "a b")])
    ).isEmpty()
    assert find_contamination(
        make_documents(spark, ["a b"]), make_benchmark(spark, [])
    ).isEmpty()
