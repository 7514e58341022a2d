"""Score documents by masked pseudo-log-likelihood: the sum of each token's log-probability given its context.

The model is class-based: P(token | context) = P(class | context) * P(token | class). A window network predicts the
class from the left and right context, and P(token | class) comes from corpus counts. The most frequent tokens each
get a dedicated class and the rest are bucketed by suffix, so the network stays small while every token keeps its
own corpus count, however rare it is.

Both counting and training cover all documents. In each training round, every task trains a replica of the network
on its partition, and Spark averages the replicas' weights.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, log1p, pmod, xxhash64

from pitchlake.llm.arrays import sliding_uint64, mix64, slice_batches, to_list_array
from pitchlake.llm.tables import (
    ScratchTables,
    deduplicate_by_key,
    store,
    select_text_columns,
)
from pitchlake.llm.window_network import WindowNetwork
from pitchlake.llm.words import WHITESPACE, Words, build_byte_classes, split_words

_TOKEN_BYTE_CLASSES = build_byte_classes(WHITESPACE, apart=string.punctuation.encode())
_OWN_CLASSES, _ENDING_CLASSES = 64, 64
_OWN_SYMBOLS, _ENDING_SYMBOLS = 1_024, 1_024
_PADDING_SYMBOL = _OWN_SYMBOLS + _ENDING_SYMBOLS
# Tokens with at least this relative frequency are shipped in the task closure; there are at most 1 / share of them.
_MIN_COMMON_TOKEN_SHARE = 2.0**-20
_SLICES_PER_COUNT_BATCH = 16
_MINIBATCH_SIZE = 512
_SCORING_BATCH_SIZE = 1_024
_LEARNING_RATE = 0.01


class _TokenBatch(NamedTuple):
    """Encoded tokens of a batch. ``places`` indexes into ``symbols``, where ``reach`` padding symbols separate texts."""

    owners: np.ndarray
    keys: np.ndarray
    ranks: np.ndarray
    classes: np.ndarray
    places: np.ndarray
    symbols: np.ndarray


def _compute_token_keys(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the tokens and their keys. A key's low bits hash the last two bytes; the rest hash the whole token."""
    words = split_words(pc.ascii_lower(texts), _TOKEN_BYTE_CLASSES)
    suffix_lengths = np.minimum(words.stops - words.starts, 2)
    suffixes = sliding_uint64(words.data)[words.stops - suffix_lengths] << (
        64 - 8 * suffix_lengths
    ).view(np.uint64)
    return words, (
        words.hashes() * _ENDING_SYMBOLS + mix64(suffixes) % _ENDING_SYMBOLS
    ).view(np.int64)


@dataclass(frozen=True)
class _TokenEncoder:
    """Encodes texts as input symbols and target classes. ``keys`` holds the common tokens by descending ``counts``."""

    keys: np.ndarray
    counts: np.ndarray
    class_totals: np.ndarray
    reach: int

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.keys)

    def encode(self, texts: pa.Array) -> _TokenBatch:
        words, keys = _compute_token_keys(texts)
        doc_indices = words.owners
        ranks = self._ranks.get_indexer(keys)
        # Uncommon tokens have rank -1, which compares greater than every other rank when viewed as unsigned.
        unsigned_ranks = ranks.view(np.uint64)
        classes = np.where(
            unsigned_ranks < _OWN_CLASSES,
            ranks,
            _OWN_CLASSES + (keys & _ENDING_CLASSES - 1),
        )
        positions = np.arange(len(keys)) + (doc_indices + 1) * self.reach
        symbols = np.full(len(keys) + (len(texts) + 1) * self.reach, _PADDING_SYMBOL)
        symbols[positions] = np.where(
            unsigned_ranks < _OWN_SYMBOLS,
            ranks,
            _OWN_SYMBOLS + (keys & _ENDING_SYMBOLS - 1),
        )
        return _TokenBatch(doc_indices, keys, ranks, classes, positions, symbols)

    def examples(
        self, tokens: _TokenBatch, indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each selected token's context window, excluding the token itself, and its target class."""
        context_offsets = np.r_[-self.reach : 0, 1 : self.reach + 1]
        return (
            tokens.symbols[tokens.places[indices, None] + context_offsets],
            tokens.classes[indices],
        )


@dataclass(frozen=True)
class MaskedModel:
    """A trained network, its token encoder, and a DataFrame of each token's ``key`` and corpus count ``n``."""

    coding: _TokenEncoder
    network: WindowNetwork
    counts: DataFrame


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key_arrays = (
        _compute_token_keys(docs["text"])[1] for docs in slice_batches(batches)
    )
    while buffered_keys := list(islice(key_arrays, _SLICES_PER_COUNT_BATCH)):
        unique_keys, counts = np.unique(
            np.concatenate(buffered_keys), return_counts=True
        )
        yield pa.record_batch({"key": unique_keys, "n": counts})


def _fit_encoder(counts_df: DataFrame, context_size: int) -> tuple[_TokenEncoder, int]:
    """Return the encoder and total token count. Class totals use add-one smoothing and allow for one unseen token."""
    class_totals = np.ones(_OWN_CLASSES + _ENDING_CLASSES)
    total_tokens = 0
    for suffix_class, n, n_distinct in (
        counts_df.groupBy(pmod("key", _ENDING_CLASSES))
        .agg(F.sum("n"), count("*"))
        .collect()
    ):
        class_totals[_OWN_CLASSES + suffix_class] += n + n_distinct
        total_tokens += n
    common_tokens = counts_df.where(
        col("n") >= max(2, total_tokens * _MIN_COMMON_TOKEN_SHARE)
    ).toArrow()
    keys, n = (
        column.to_numpy()
        for column in common_tokens.sort_by(
            [("n", "descending"), ("key", "ascending")]
        ).columns
    )
    top_counts = n[:_OWN_CLASSES] + 1
    class_totals[: len(top_counts)] = top_counts
    np.subtract.at(
        class_totals, _OWN_CLASSES + keys[:_OWN_CLASSES] % _ENDING_CLASSES, top_counts
    )
    return _TokenEncoder(keys, n, class_totals, context_size), total_tokens


def _train_replica(
    batches: Iterator[pa.RecordBatch],
    coding: _TokenEncoder,
    network: WindowNetwork,
    masked: float,
    rate: float,
) -> Iterator[pa.RecordBatch]:
    def sample_minibatches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for docs in slice_batches(batches):
            tokens = coding.encode(docs["text"])
            rng = np.random.default_rng(docs["lot"][0].as_py() % 2**64)
            for _ in range(math.ceil(masked * len(tokens.keys) / _MINIBATCH_SIZE)):
                yield coding.examples(
                    tokens, rng.integers(len(tokens.keys), size=_MINIBATCH_SIZE)
                )

    replica, n_examples = network.trained(sample_minibatches(), rate)
    if n_examples:
        weight_indices = np.arange(len(replica.weights))
        yield pa.record_batch(
            {
                "cell": weight_indices,
                "weight": replica.weights,
                "examples": np.full(len(weight_indices), n_examples),
            }
        )


def train_masked_model(
    docs: DataFrame,
    context_size: int = 2,
    masked: float = 0.15,
    num_rounds: int = 3,
    min_examples: int = 200_000,
    seed: int = 0,
) -> MaskedModel:
    """Count all tokens in the corpus and train on a ``masked`` fraction of them, sampled from all documents.

    A token is a run of ASCII punctuation or a run of other non-whitespace characters, with A-Z lowercased. The
    network sees ``context_size`` tokens on each side. Each document is assigned to one of ``num_rounds`` rounds, and
    the replicas are averaged after every round. A small corpus is oversampled to reach ``min_examples``. Unlike the
    counts, the weights depend somewhat on partitioning. Null texts and empty input contribute no training examples.
    """
    texts_df = select_text_columns(docs)
    counts_df = store(
        texts_df.mapInArrow(_count_tokens, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
    encoder, total_tokens = _fit_encoder(counts_df, context_size)
    network = WindowNetwork.untrained(
        _PADDING_SYMBOL + 1, 2 * context_size, encoder.class_totals, seed
    )
    masked = max(masked, min_examples / max(total_tokens, 1))
    hashed_df = texts_df.select("text", xxhash64("doc_id", lit(seed)).alias("lot"))
    for round_index in range(num_rounds):
        train_fn = partial(
            _train_replica,
            coding=encoder,
            network=network,
            masked=masked,
            rate=_LEARNING_RATE / (round_index + 1),
        )
        replicas_df = hashed_df.where(
            pmod("lot", num_rounds) == round_index
        ).mapInArrow(train_fn, "cell long, weight float, examples long")
        mean_weights = (
            replicas_df.groupBy("cell")
            .agg(expr("sum(double(weight) * examples) / sum(examples) AS mean"))
            .toArrow()
        )
        weights = network.weights.copy()
        weights[mean_weights["cell"].to_numpy()] = mean_weights["mean"].to_numpy()
        network = replace(network, weights=weights)
    return MaskedModel(encoder, network, counts_df)


def _score_batches(
    batches: Iterator[pa.RecordBatch], coding: _TokenEncoder, network: WindowNetwork
) -> Iterator[pa.RecordBatch]:
    """Score each document, treating its ``uncommon`` tokens as unseen; the caller joins in their counts."""
    log_counts = np.log1p(np.append(coding.counts, 0))
    log_totals = np.log(coding.class_totals)
    for docs in slice_batches(batches):
        tokens = coding.encode(docs["text"])
        scores = log_counts[tokens.ranks] - log_totals[tokens.classes]
        for start in range(0, len(scores), _SCORING_BATCH_SIZE):
            token_slice = slice(start, start + _SCORING_BATCH_SIZE)
            scores[token_slice] += network.log_probabilities(
                *coding.examples(tokens, token_slice)
            )
        uncommon_indices = np.flatnonzero(tokens.ranks < 0)
        offsets = np.searchsorted(tokens.owners, np.arange(len(docs) + 1))
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_tokens": np.diff(offsets),
                "score": np.bincount(tokens.owners, scores, len(docs)).astype(
                    np.float64
                ),
                "uncommon": to_list_array(
                    tokens.keys[uncommon_indices],
                    np.searchsorted(uncommon_indices, offsets),
                ),
            }
        )


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_pseudo_likelihood`` and ``pseudo_perplexity`` for each document.

    All tokens are scored. A text that is null or has no tokens gets a log-likelihood of 0 and a null perplexity.
    Tokens unseen in training have a count of 0, and all counts use add-one smoothing. Rows with a null id are
    dropped, and duplicate ids are deduplicated by keeping the greatest text. Other columns are ignored, and empty
    input yields empty output.
    """
    texts_df = deduplicate_by_key(select_text_columns(docs), "doc_id", "text")
    with ScratchTables(docs.sparkSession) as scratch:
        scored_df = scratch.store(
            texts_df.mapInArrow(
                partial(_score_batches, coding=model.coding, network=model.network),
                "doc_id long, n_tokens long, score double, uncommon array<long>",
            )
        )
        uncommon_counts_df = scored_df.select(
            "doc_id", explode("uncommon").alias("key")
        ).join(model.counts, "key")
        corrections_df = uncommon_counts_df.groupBy("doc_id").agg(
            F.sum(log1p("n")).alias("credit")
        )
        totals_df = scored_df.join(corrections_df, "doc_id", "left").selectExpr(
            "doc_id", "n_tokens", "score + coalesce(credit, 0) AS log_pseudo_likelihood"
        )
        return store(
            totals_df.selectExpr(
                "*",
                "exp(try_divide(-log_pseudo_likelihood, n_tokens)) AS pseudo_perplexity",
            )
        )
