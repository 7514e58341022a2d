"""Test exact write/read round trips of token shards and the permutation that defines the training order."""

from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tiktoken import Encoding

from pitchlake.llm.feistel import FeistelPermutation
from pitchlake.llm.queries import BYTE_RANKS_FILE, resolve_tokenizer_path
from pitchlake.llm.token_shards import (
    SPLIT_PATTERN,
    load_ranks,
    read_training_order,
    write_training_order,
)
from tests.builders import values
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a <|endoftext|> b",
    generate_text(Random(16), 20_000),
    *(generate_text(Random(n), n) for n in range(60)),
]
SMALL_SHARD_OPTIONS = {"sequence_length": 37, "sequences_per_shard": 200}


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return load_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def written(spark, ranks, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shards")
    return folder, write_training_order(
        make_documents(spark, TEXTS), str(folder), ranks, key=5, **SMALL_SHARD_OPTIONS
    )


def read_shard_bytes(folder: Path) -> list[bytes]:
    return [file.read_bytes() for file in sorted(folder.glob("*.bin"))]


@settings(deadline=None)
@given(st.integers(1, 3_000), st.integers(-(2**63), 2**63))
def test_permutation_is_bijective(size, key):
    permutation = FeistelPermutation(size, key)
    permuted = permutation.apply(np.arange(size))
    assert (
        sorted(permuted) == permutation.invert(permuted).tolist() == list(range(size))
    )


def test_permutation_is_uncorrelated_and_supports_large_domains():
    indices = np.arange(20_000)
    first, second = (
        FeistelPermutation(len(indices), key).apply(indices) for key in (0, 1)
    )
    assert (
        np.abs(
            np.corrcoef([indices, first, np.roll(first, 1), second]) - np.eye(4)
        ).max()
        < 0.03
    )
    large_permutation = FeistelPermutation(10**17, 0)
    assert np.array_equal(
        large_permutation.invert(large_permutation.apply(indices)), indices
    )
    with pytest.raises(ValueError):
        large_permutation.apply(np.array([-1]))


def test_shards_contain_every_document(spark, ranks, written):
    folder, layout = written
    shards = read_shard_bytes(folder)
    assert len(shards) == layout.shards > 4 and {
        len(shard) for shard in shards[:-1]
    } == {200 * 37 * 2}
    slots = np.frombuffer(b"".join(shards), "<u2").reshape(layout.sequences, 37)
    stream = slots[layout.order.apply(np.arange(layout.sequences))].ravel().tolist()
    encoding = Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = [[*encoding.encode_ordinary(text or ""), len(ranks)] for text in TEXTS]
    assert stream == [token for ids in expected for token in ids] + [len(ranks)] * (
        -layout.tokens % 37
    )
    doc_spans = values(spark.read.parquet(f"{folder}/documents.parquet"))
    assert [
        stream[offset : offset + length] for _, offset, length in doc_spans
    ] == expected


def test_reading_resumes_at_any_slot(spark, written):
    folder, layout = written
    rows = values(read_training_order(spark, str(folder)))
    assert np.array([row[-1] for row in rows], "<u2").tobytes() == b"".join(
        read_shard_bytes(folder)
    )
    assert sum(row[3] for row in rows) == layout.tokens
    assert (
        sorted(row[2] for row in rows)
        == [row[0] for row in rows]
        == list(range(layout.sequences))
    )
    for slot in (200, 333, layout.sequences, 10**9):
        assert values(read_training_order(spark, str(folder), slot)) == rows[slot:]


def test_shards_are_deterministic_per_key(spark, ranks, written, tmp_path):
    ids = [*reversed(range(len(TEXTS))), 3, None]
    reordered_docs = make_documents(
        spark, [*reversed(TEXTS), TEXTS[3], "no id"], ids
    ).repartition(5)
    for key in (5, 6):
        write_training_order(
            reordered_docs,
            f"{tmp_path}/{key}",
            ranks,
            key,
            waves=1,
            **SMALL_SHARD_OPTIONS,
        )
    assert (
        read_shard_bytes(tmp_path / "5")
        == read_shard_bytes(written[0])
        != read_shard_bytes(tmp_path / "6")
    )


def test_large_ids_use_uint32_and_full_sequence_is_not_padded(spark, tmp_path):
    large_ranks = {bytes([byte]): 70_000 + byte for byte in range(256)}
    write_training_order(
        make_documents(spark, ["\x01\x02"]),
        str(tmp_path),
        large_ranks,
        sequence_length=3,
    )
    assert np.frombuffer(*read_shard_bytes(tmp_path), "<u4").tolist() == [
        70_001,
        70_002,
        70_256,
    ]


def test_handles_empty_input_and_rejects_overwrite(spark, ranks, tmp_path):
    assert (
        write_training_order(make_documents(spark, []), str(tmp_path), ranks).shards
        == 0
    )
    assert read_training_order(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_training_order(make_documents(spark, []), str(tmp_path), ranks)
