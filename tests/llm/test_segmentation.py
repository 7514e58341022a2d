"""Test sampled segmentations against exhaustive enumeration and the SentencePiece decoder."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from random import Random

import pytest
from pyspark.sql.functions import desc
from sentencepiece import SentencePieceProcessor

from pitchlake.llm.pieces import PieceVocabulary
from pitchlake.llm.queries import PIECE_MODEL_FILE, resolve_tokenizer_path
from pitchlake.llm.segmentation import decode_pieces, sample_segmentations
from tests.builders import values
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text

TEXT, ALPHA = "the cats", 0.2


@pytest.fixture(scope="module")
def vocabulary() -> PieceVocabulary:
    return PieceVocabulary(resolve_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def processor() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def chances(vocabulary, processor) -> dict[tuple, float]:
    def enumerate_segmentations(remaining: str) -> Iterator[tuple]:
        if not remaining:
            yield ()
        for length in range(1, len(remaining) + 1):
            if piece_id := processor.piece_to_id(remaining[:length]):
                yield from (
                    (piece_id, *tail)
                    for tail in enumerate_segmentations(remaining[length:])
                )

    normalized = f" {TEXT}".replace(" ", "▁")
    weights = {
        ids: math.exp(ALPHA * vocabulary.log_weights[list(ids)].sum())
        for ids in enumerate_segmentations(normalized)
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_oversized_sample_returns_each_segmentation_once(spark, vocabulary, chances):
    rows = sample_segmentations(
        make_documents(spark, [TEXT]), vocabulary, len(chances) + 5, ALPHA
    ).collect()
    assert len(rows) == len(chances) > 50
    assert {
        tuple(row.token_ids): math.exp(row.log_prob) for row in rows
    } == pytest.approx(chances)
    assert {row.log_inclusion for row in rows} == {0.0}


def test_samples_without_replacement_with_unbiased_importance_weights(
    spark, vocabulary, chances
):
    num_docs = 8_000
    rows = sample_segmentations(
        make_documents(spark, [TEXT] * num_docs), vocabulary, 4, ALPHA
    ).collect()
    assert len({(row.doc_id, tuple(row.token_ids)) for row in rows}) == 4 * num_docs
    sample_counts = Counter((row.sample_no, tuple(row.token_ids)) for row in rows)
    weights = defaultdict(float)
    for row in rows:
        weights[tuple(row.token_ids)] += (
            math.exp(row.log_prob - row.log_inclusion) / num_docs
        )
    for ids, first_prob in chances.items():
        second_prob = sum(
            other_prob * first_prob / (1 - other_prob)
            for other_ids, other_prob in chances.items()
            if other_ids != ids
        )
        tolerance = 4.5 * math.sqrt(first_prob / num_docs) + 2 / num_docs
        assert [
            sample_counts[1, ids] / num_docs,
            sample_counts[2, ids] / num_docs,
        ] == pytest.approx([first_prob, second_prob], abs=tolerance)
        assert weights[ids] == pytest.approx(first_prob, abs=tolerance)
    assert sum(weights.values()) == pytest.approx(1, abs=0.03)


def test_all_texts_round_trip(spark, vocabulary, processor):
    tokenizer_edge_cases = [
        "  two  spaces  ",
        "<s> <0x41> </s>",
        "ﬁ\r\n\ttab",
        "𒀀\U0010ffff",
        "a" * 5_000,
        generate_text(Random(11), 200_000),
    ]
    texts = [*EDGE_CASE_TEXTS, *tokenizer_edge_cases]
    rows = decode_pieces(
        sample_segmentations(make_documents(spark, texts), vocabulary, 3), vocabulary
    ).collect()
    assert {row.doc_id for row in rows} == set(range(len(texts)))
    for row in rows:
        assert row.round_trip and row.n_tokens == len(row.token_ids)
        assert row.text == processor.decode(row.token_ids) == (texts[row.doc_id] or "")
        assert row.log_prob <= 0 and -math.inf < row.log_inclusion <= 0
    assert [(row.token_ids, row.log_prob) for row in rows if row.doc_id < 2] == [
        ([], 0.0)
    ] * 2


def test_samples_depend_only_on_seed_and_row(spark, vocabulary):
    docs = make_documents(
        spark, [f"unsegmentable gibberishness {n % 20} " * 30 for n in range(40)]
    )
    samples = values(sample_segmentations(docs, vocabulary, 3))
    assert len({tuple(row[2]) for row in samples}) == 120
    assert (
        values(
            sample_segmentations(
                docs.filter("doc_id < 9").orderBy(desc("doc_id")), vocabulary, 3
            )
        )
        == samples[:27]
    )
    assert values(sample_segmentations(docs, vocabulary, 3, seed=1)) != samples


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, vocabulary):
    first_row, duplicate_row, null_id_row = values(
        sample_segmentations(
            make_documents(spark, [TEXT] * 3, [1, 1, None]), vocabulary, 1
        )
    )
    assert first_row == duplicate_row and null_id_row[0] is None
    assert values(
        sample_segmentations(make_documents(spark, [None]), vocabulary), "n_tokens"
    ) == [(0,)]
    assert sample_segmentations(make_documents(spark, []), vocabulary).isEmpty()


def test_decoding_handles_null_special_and_invalid_token_ids(
    spark, vocabulary, processor
):
    word_id, invalid_byte_id = processor.piece_to_id(["▁word", "<0xFF>"])
    df = spark.sql(
        f"VALUES (0, NULL), (1, array(1, {word_id}, NULL, -5, 99999, 2)), (2, array({invalid_byte_id})) t(n, token_ids)"
    )
    assert values(decode_pieces(df, vocabulary), "n", "text") == [
        (0, None),
        (1, "word"),
        (2, "�"),
    ]
