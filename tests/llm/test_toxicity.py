"""Test toxicity scoring. The insults and surrounding sentences are synthetic test data."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlake.llm.lexicon import NO_TERM, Lexicon, allowed_edits
from pitchlake.llm.toxicity import context_score, score_toxicity, train_toxicity_model
from pitchlake.operators.relational import create_local_df
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["nitwit", "dunderhead", "blockhead", "loser"]


def edit_distance(a: str, b: str) -> int:
    prev_row, row = [], list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_prev_row, prev_row, row = prev_row, row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
            if i > 1 and j > 1 and (x, y) == (b[j - 2], a[i - 2]):
                row[j] = min(row[j], prev_prev_row[j - 2] + 1)
    return row[-1]


def find_nearest_term(word: str, terms: list[str]) -> tuple[int, int]:
    fuzzy_matches = [
        (edit_distance(word, t), 0, n)
        for n, t in enumerate(terms)
        if "*" not in t and edit_distance(word, t) <= allowed_edits(t)
    ]
    prefix_matches = [
        (0, 99 - len(t), n)
        for n, t in enumerate(terms)
        if "*" in t and word.startswith(t[:-1])
    ]
    edits, _, term_index = min(fuzzy_matches + prefix_matches, default=(0, 0, NO_TERM))
    return term_index, edits


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.from_regex(r"[abé]{3,10}\*?", fullmatch=True), max_size=8, unique=True),
    st.lists(
        st.text("abé😀", min_size=3, max_size=13) | st.text("ab", max_size=40),
        min_size=20,
        max_size=40,
    ),
)
def test_automata_find_the_nearest_term(terms, words):
    assert list(zip(*Lexicon(terms).look_up(pa.array(words)))) == [
        find_nearest_term(word, terms) for word in words
    ]


def make_labels(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_local_df(spark, rows, {"doc_id": "bigint", "toxic": "int"})
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train on a corpus with a heavily duplicated toxic page and "closer", a benign word one edit from an insult."""
    rng = Random(5)

    def generate_toxic_text() -> str:
        return " ".join(
            f"{generate_text(rng, 12, 300)} {rng.choice(INSULTS)}"
            for _ in range(rng.randrange(1, 4))
        )

    toxic = [
        *(generate_toxic_text() for _ in range(100)),
        *[f"marmalade {generate_toxic_text()}"] * 50,
    ]
    clean = [
        f"{generate_text(rng, 30, 300)} {'closer' * (n % 9 == 0)} {generate_text(rng, 5, 300)}"
        for n in range(600)
    ]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    edge_case_labels = [(0, 0), (200, None), (None, 1), (9_999, 1), (750, 1)]
    return train_toxicity_model(
        make_documents(spark, [*toxic, *clean, None]),
        make_labels(spark, labels + edge_case_labels),
    )


def score_texts(spark, model, texts: list) -> list[float]:
    return [
        score
        for _, score in values(score_toxicity(make_documents(spark, texts), model))
    ]


def test_learned_lexicon_contains_only_insults(model):
    assert sorted(model.lexicon.terms) == sorted(INSULTS)


def test_flags_misspellings_but_not_similar_benign_words(spark, model):
    spellings = [
        "nitwit",
        "NITWIT!!",
        "n1tw1t",
        "nitwitt",
        "n*twit",
        "mitwit",
        "dunderhed",
        "blokhead",
    ]
    spellings += ["niwtit", "intwit", "nitwiiiiit", "bloooockheeeead"]
    assert (
        min(
            score_texts(
                spark, model, [f"what a {spelling} you are" for spelling in spellings]
            )
        )
        > 0.3
    )
    assert (
        max(score_texts(spark, model, ["come a little closer", "what a day it was"]))
        < 0.05
    )


def test_distinguishes_quotation_from_abuse(spark, model):
    texts = [
        "you nitwit",
        "that nitwit",
        'the word "nitwit" is rude',
        "it read “what a nitwit” there",
        "> what a nitwit\nno",
    ]
    targeted, untargeted, *quoted = score_texts(spark, model, texts)
    assert targeted > untargeted > 0.3 > max(quoted)


@pytest.mark.parametrize(
    ("before", "after"),
    [('a "title" and a ', ' "again"'), ("it's a ", " isn't it"), ('an "open ', "")],
)
def test_non_enclosing_quotes_do_not_reduce_score(before, after):
    assert context_score(before, after) == 1


def test_detects_abuse_at_end_of_long_text(spark, model):
    benign_text = generate_text(Random(6), 300_000, 300)
    benign_score, abusive_score = score_texts(
        spark,
        model,
        [benign_text, f"{benign_text} you nitwit, you loser, you blockhead"],
    )
    assert benign_score < 0.05 and abusive_score > 0.3


def test_handles_edge_case_rows(spark, model):
    assert len(set(score_texts(spark, model, EDGE_CASE_TEXTS))) == 1
    assert values(
        score_toxicity(make_documents(spark, ["a"] * 3, [1, 1, None]), model), "doc_id"
    ) == [(1,), (1,), (None,)]
    assert score_toxicity(make_documents(spark, []), model).isEmpty()


def test_known_terms_work_without_labels(spark):
    model = train_toxicity_model(
        make_documents(spark, []),
        make_labels(spark, []),
        known_terms=["Nitwit", "dunder*"],
    )
    *abusive_scores, benign_score = score_texts(
        spark, model, ["you nitwit", "dunderheads", "hello"]
    )
    assert min(abusive_scores) > 0.3 >= benign_score


def test_duplicate_rows_count_as_one_training_example(spark):
    def fit_coefficients(num_copies: int) -> list[float]:
        docs = make_documents(
            spark, ["hello"] + ["you nitwit"] * num_copies, [0] + [1] * num_copies
        )
        return train_toxicity_model(
            docs, make_labels(spark, [(0, 0), (1, 1)]), ["nitwit"]
        ).coefficients.tolist()

    assert fit_coefficients(200) == pytest.approx(fit_coefficients(1))


def test_single_class_labels_produce_empty_lexicon(spark):
    model = train_toxicity_model(
        make_documents(spark, ["a b", "c"]), make_labels(spark, [(0, 0), (1, 0)])
    )
    assert not model.lexicon.terms and score_texts(spark, model, ["a b"]) < [0.05]
