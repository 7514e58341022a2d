"""Tests for language identification, using more synthetic languages than fit in a one-byte bitmask."""

from random import Random

import pyarrow as pa
import pytest

from pitchlake.llm.language import identify_languages, train_language_filters
from pitchlake.operators.relational import create_local_df
from tests.builders import values
from tests.llm.corpora import make_documents, with_conflicting_columns

ALPHABETS = ["abcdefghiklmnoprstu"] * 8 + ["абвгдежзиклмно", "あいうえおかきくけこ"]


def generate_language_text(language_id: int, rng: Random, num_words: int) -> str:
    language_rng = Random(language_id)
    syllables = [
        "".join(language_rng.choices(ALPHABETS[language_id], k=3)) for _ in range(25)
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(num_words)
    )


def make_corpus(spark, rows: list[tuple]):
    columns = {"doc_id": "bigint", "lang": "string", "text": "string"}
    return with_conflicting_columns(
        create_local_df(spark, [(n, *row) for n, row in enumerate(rows)], columns)
    )


@pytest.fixture(scope="module")
def training(spark):
    """Build a training corpus in which each generated text includes a few words from the next language."""
    rng = Random(7)
    rows = [
        (
            f"l{n % 10}",
            f"{generate_language_text(n % 10, rng, 100)} {generate_language_text((n + 1) % 10, rng, 5)}",
        )
        for n in range(200)
    ]
    return make_corpus(
        spark, [*rows, (None, "unlabelled"), ("mute", None), ("digits", "123")]
    )


@pytest.fixture(scope="module")
def filters(training):
    return train_language_filters(training)


def test_classifies_short_held_out_texts_case_insensitively(spark, filters):
    rng = Random(8)
    texts = [generate_language_text(n % 10, rng, 5) for n in range(200)]
    predictions = values(
        identify_languages(
            make_documents(spark, texts + [f"{text.upper()}!!" for text in texts]),
            filters,
        )
    )
    assert [language for _, language, _ in predictions] == [
        f"l{n % 10}" for n in range(400)
    ]
    assert all(0.7 < score <= 1 for _, _, score in predictions)


def test_classifies_long_text_without_truncation(spark, filters):
    text = f"{generate_language_text(0, Random(9), 60_000)} {generate_language_text(4, Random(9), 90_000)}"
    assert values(
        identify_languages(make_documents(spark, [text]), filters), "lang_pred"
    ) == [("l4",)]


def test_score_is_corrected_for_false_positives(spark, training):
    undersized_filters = train_language_filters(training, slot_bits=14)
    unknown_text = "".join(
        Random(10).choices([chr(code) for code in range(0x4E00, 0x6E00)], k=20_000)
    )
    expected = undersized_filters.false_positive_rates()
    assert expected.max() > 2 * 0.003
    assert undersized_filters.hit_rates(pa.array([unknown_text]))[0] == pytest.approx(
        expected, abs=0.003
    )
    assert (
        identify_languages(make_documents(spark, [unknown_text]), undersized_filters)
        .first()
        .score
        < 0.003
    )


def test_texts_without_letters_are_undetermined(spark, filters):
    texts = [None, "", " \n", "12 + 3 = €😀", "q", "q", "q"]
    ids = [0, 1, 2, 3, 4, 4, None]
    predictions = values(identify_languages(make_documents(spark, texts, ids), filters))
    assert predictions[:4] == [(n, "und", 0.0) for n in range(4)]
    assert [(doc_id, language[0]) for doc_id, language, _ in predictions[4:]] == [
        (4, "l"),
        (4, "l"),
        (None, "l"),
    ]


def test_tie_break_prefers_language_with_more_training_text(spark):
    filters = train_language_filters(
        make_corpus(spark, [("aa", "same"), ("bb", "same"), ("bb", "same")])
    )
    assert values(
        identify_languages(make_documents(spark, ["same", "xyz"]), filters)
    ) == [(0, "bb", 1.0), (1, "bb", 0.0)]


def test_handles_empty_input_and_empty_training_corpus(spark, filters):
    assert identify_languages(make_documents(spark, []), filters).isEmpty()
    empty_filters = train_language_filters(make_corpus(spark, []))
    assert values(
        identify_languages(make_documents(spark, ["hello"]), empty_filters)
    ) == [(0, "und", 0.0)]
