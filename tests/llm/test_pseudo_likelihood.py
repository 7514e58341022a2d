"""Test the masked window network and its pseudo-likelihood scores on held-out text from a synthetic grammar."""

import math
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pitchlake.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from pitchlake.llm.window_network import WindowNetwork
from tests.builders import values
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents


def generate_sentences(rng: Random, count: int) -> str:
    """Generate sentences of three words sharing a numeric suffix, followed by a rare name."""
    suffixes = (rng.randrange(8) for _ in range(count))
    return " ".join(
        f"left{n} middle{n} right{n} name{rng.randrange(9_000)} ." for n in suffixes
    )


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = Random(12)
    return [generate_sentences(rng, 20) for _ in range(200)]


@pytest.fixture(scope="module")
def model(spark, texts):
    return train_masked_model(make_documents(spark, [*texts, None, ""]))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = WindowNetwork.untrained(6, 4, np.ones(5), seed=0)
    network = replace(network, weights=rng.normal(0, 0.3, len(network.weights)))
    windows = rng.integers(6, size=(9, 4))
    classes = rng.integers(5, size=9)
    for step in rng.normal(0, 1e-7, (20, len(network.weights))):
        log_probs_plus, log_probs_minus = (
            replace(network, weights=network.weights + s).log_probabilities(
                windows, classes
            )
            for s in (step, -step)
        )
        assert network.gradient(windows, classes) @ step == pytest.approx(
            (log_probs_minus - log_probs_plus).mean() / 2, rel=1e-4
        )


def test_token_counts_match_corpus(model, texts):
    assert sorted(row.n for row in model.counts.collect()) == sorted(
        Counter(" ".join(texts).split()).values()
    )


def test_score_is_sum_of_token_log_probabilities(spark, model, texts):
    counts = Counter(" ".join(texts).split())
    class_by_word = dict(zip(counts, model.coding.encode(pa.array(counts)).classes))
    text = f"{texts[0]} unheard"
    tokens = model.coding.encode(pa.array([text]))
    expected = 0.0
    for position, (word, class_id) in enumerate(zip(text.split(), tokens.classes)):
        class_words = [other for other in counts if class_by_word[other] == class_id]
        in_class_prob = (counts[word] + 1) / (
            sum(counts[other] + 1 for other in class_words) + (class_id >= 64)
        )
        window = np.delete(tokens.symbols[position : position + 5], 2)
        expected += model.network.log_probabilities(
            window[None], class_id[None]
        ).item() + math.log(in_class_prob)
    [row] = score_pseudo_likelihood(make_documents(spark, [text]), model).collect()
    assert row[1:] == pytest.approx(
        (101, expected, math.exp(-expected / 101)), rel=1e-5
    )


def test_left_or_right_context_alone_predicts_masked_token(model):
    def masked_token_probability(text: str) -> float:
        return math.exp(
            model.network.log_probabilities(
                *model.coding.examples(model.coding.encode(pa.array([text])), [2])
            )[0]
        )

    baseline = masked_token_probability(". left2 middle1 right3 name1")
    assert masked_token_probability(". left1 middle1 right1 name1") > 0.6
    assert masked_token_probability(". left1 middle1 right3 name1") > 3 * baseline
    assert masked_token_probability(". left2 middle1 right1 name1") > 3 * baseline


def test_held_out_text_scores_higher_than_shuffled_text(spark, model):
    rng = Random(13)
    held_out = [generate_sentences(rng, 5) for _ in range(30)]
    shuffled = [" ".join(rng.sample(text.split(), 25)) for text in held_out]
    scores = [
        row[2]
        for row in values(
            score_pseudo_likelihood(make_documents(spark, held_out + shuffled), model)
        )
    ]
    assert min(scores[:30]) > max(scores[30:])


def test_handles_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_sentences(Random(14), 50_000), "a", "a", "a"]
    ids = [*range(len(EDGE_CASE_TEXTS) + 1), 99, 99, None]
    rows = values(score_pseudo_likelihood(make_documents(spark, texts, ids), model))
    assert rows[:3] == [(n, 0, 0.0, None) for n in range(3)]
    assert [row[:2] for row in rows[-2:]] == [(len(EDGE_CASE_TEXTS), 250_000), (99, 1)]
    assert all(
        -math.inf < score < 0 and perplexity > 1 for _, _, score, perplexity in rows[3:]
    )


def test_handles_empty_input(spark):
    untrained_model = train_masked_model(make_documents(spark, []))
    assert score_pseudo_likelihood(make_documents(spark, []), untrained_model).isEmpty()
    assert score_pseudo_likelihood(
        make_documents(spark, ["a b"]), untrained_model
    ).first().pseudo_perplexity == pytest.approx(128)
