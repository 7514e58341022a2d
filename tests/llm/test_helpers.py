"""Tests for word tokenization, shared table utilities and connected components."""

from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlake.llm.arrays import slice_batches
from pitchlake.llm.components import connected_components, union_find
from pitchlake.llm.tables import ScratchTables, deduplicate_by_key, sample_per_label
from pitchlake.llm.words import split_words
from pitchlake.operators.relational import create_local_df
from tests.builders import values
from tests.llm.corpora import (
    make_documents,
    find_connected_components,
    split_on_whitespace,
)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab\0é \n\x0b\x1f", max_size=60), min_size=1))
def test_words_and_hashes_match_whitespace_split(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string()).slice(1))
    expected = [word.encode() for text in texts for word in split_on_whitespace(text)]
    vocabulary, word_ids = words.vocabulary()
    assert vocabulary.take(word_ids).to_pylist() == expected
    assert words.counts.tolist() == [len(split_on_whitespace(text)) for text in texts]
    assert (
        len(set(zip(words.hashes(), expected)))
        == len(set(words.hashes()))
        == len(set(expected))
    )


def test_batch_slices_preserve_rows_and_approximate_target_size():
    batch = pa.record_batch(
        {"text": ["a" * 40, None, "b" * 40, "c" * 500, "", "d" * 40]}
    )
    slices = list(slice_batches([batch, batch.slice(0, 0)], size=50))
    assert pa.Table.from_batches(slices) == pa.table(batch)
    assert [len(batch_slice) for batch_slice in slices] == [3, 1, 2]


def test_deduplicate_by_key_keeps_one_row_per_id(spark):
    docs_df = make_documents(
        spark, ["a", "b", None, None, "c", "d"], [1, 1, 1, 2, None, 3]
    )
    deduped_df = deduplicate_by_key(docs_df, "doc_id", "text")
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id", "text") == [(1, "b"), (2, None), (3, "d")]


def test_sample_per_label_downsamples_only_frequent_labels(spark):
    labels_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "CASE WHEN id < 7 THEN 'rare' WHEN id > 9 THEN 'usual' END l"
    )
    (_, rare_count), (_, frequent_count) = values(
        sample_per_label(labels_df, "l", 500).groupBy("l").count()
    )
    assert rare_count == 7 and 400 < frequent_count < 600


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), ScratchTables(spark) as scratch:
        files = [
            Path(uri.removeprefix("file://"))
            for uri in scratch.store(spark.range(3)).inputFiles()
        ]
        assert all(file.exists() for file in files)
        raise ZeroDivisionError
    assert files and not any(file.exists() for file in files)


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1))
def test_union_find_labels_components_by_smallest_node(edges):
    assert dict(
        enumerate(union_find(30, *np.array(edges).T))
    ) == find_connected_components(range(30), edges)


@pytest.mark.parametrize("links_per_task", [10_000, 60])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = Random(1)
    sparse_ids = rng.sample(range(-(2**62), -(2**61)), 300)
    edges = [
        *zip(sparse_ids, sparse_ids[1:]),
        *((node, node + 1) for node in range(100)),
        *((leaf, 2**63 - 1) for leaf in range(200, 400)),
        *((rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)),
    ]
    with ScratchTables(spark) as scratch:
        edges_df = scratch.store(
            create_local_df(spark, edges * 2, {"a": "bigint", "b": "bigint"})
        )
        actual = values(connected_components(edges_df, scratch, links_per_task))
    assert actual == sorted(
        find_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )
