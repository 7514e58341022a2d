"""Toxicity scoring based on fuzzy lexicon matching, with each hit weighted by its context.

Training has three steps, all run on a bounded sample of labelled documents:

1. Learn the lexicon: words and stems that occur in far more contexts in toxic text than in clean text. Counting
   distinct contexts rather than occurrences excludes the benign words of a heavily duplicated toxic page.
2. Learn a weight per term and edit distance from the hit rates in toxic and clean text. Benign words with a
   similar spelling to a term are down-weighted, while unseen misspellings keep most of their weight.
3. Fit a logistic regression that predicts a document's score from the total and density of its weighted hits.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat,
    contains,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    make_valid_utf8,
    when,
)

from pitchlake.llm.arrays import (
    from_binary_array,
    slice_batches,
    to_binary_array,
    to_list_array,
)
from pitchlake.llm.lexicon import (
    STEM_WILDCARD,
    MAX_TERM_LENGTH,
    MAX_EDITS,
    NO_TERM,
    Lexicon,
)
from pitchlake.llm.tables import (
    ScratchTables,
    deduplicate_by_key,
    sample_per_label,
    select_text_columns,
)
from pitchlake.llm.words import (
    WHITESPACE,
    Words,
    build_byte_classes,
    hash_ngrams,
    split_words,
)
from pitchlake.session import get_full_parallelism

# Symbols that can substitute for a letter, such as * and !, are not word separators.
_WORD_BYTE_CLASSES = build_byte_classes(WHITESPACE + b".,;:?()[]{}<>\"'/\\|=+_-")
_LEETSPEAK_MAP = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a"}
_DECORATIVE_CHARS = "!#$%&*^`~“”„‘’«»¡¿…–—"

# Context detection and the resulting weight multipliers. Cue words cover English, German, French and Spanish.
_CONTEXT_BYTES = 160
_CUE_WINDOW_WORDS = 5
_OPEN_QUOTE = re.compile(
    r"""(?:(?<!\S)(?:"(?!\s)[^"]*|'(?!\s)(?:[^']|\b'\b)*|[„“«‘][^“”»’]*)|(?:^|\n)>[^\n]*)\Z"""
)
_CLOSE_QUOTE = re.compile(r"""(?<!\s)["'’“](?!\w)|[”»]""")
_REPORTING_CUES = frozenset(
    "said says wrote called calling quoted quote word term insult slur sagte nannte wort dit traité mot dijo llamó "
    "palabra".split()
)
_SECOND_PERSON_CUES = frozenset(
    "you your yourself du dich dein tu toi vous tú eres".split()
)
_QUOTED, _REPORTED, _ADDRESSED = 0.1, 0.5, 1.25

_STEM_LENGTHS = range(4, 9)
_MIN_WORDS_PER_STEM = 3
_MIN_TOXIC_RATIO = 8
# Prior toxic-to-clean likelihood ratios for hits at edit distance 0, 1 and 2, assumed when training has seen none.
_PRIOR_RATIOS = np.array([50.0, 15.0, 4.0])
_PASSAGE_WORDS = 100
# One per column of ``_extract_features``, intercept first. Used unchanged when there is no training data.
_PRIOR_COEFFICIENTS = np.array([-4.0, 1.0, 1.0, 1.5, 1.0])


class _LexiconHits(NamedTuple):
    """Lexicon matches in a batch: word index, document index, and an id encoding the term and edit distance."""

    places: np.ndarray
    owners: np.ndarray
    kinds: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with its hit weights and regression coefficients. ``weights[term, edits]`` is between 0 and 1."""

    lexicon: Lexicon
    weights: np.ndarray
    coefficients: np.ndarray


def _collapse_repeated_letters(words: pa.Array) -> pa.Array:
    """Collapse each run of three or more identical letters (a-z), as in an elongated word, to a single letter."""
    data, offsets = from_binary_array(words)
    triple_ends = 2 + np.flatnonzero((data[2:] == data[1:-1]) & (data[2:] == data[:-2]))
    in_same_word = (
        triple_ends - offsets[np.searchsorted(offsets, triple_ends, "right") - 1] >= 2
    )
    triple_ends = triple_ends[
        in_same_word & (data[triple_ends] >= ord("a")) & (data[triple_ends] <= ord("z"))
    ]
    drop_indices = np.union1d(triple_ends - 1, triple_ends)
    return to_binary_array(
        np.delete(data, drop_indices), offsets - np.searchsorted(drop_indices, offsets)
    ).view(pa.string())


def _normalize(words: pa.Array) -> pa.Array:
    words = pc.utf8_trim(pc.utf8_lower(words), _DECORATIVE_CHARS)
    decoded = words
    for symbol, letter in _LEETSPEAK_MAP.items():
        decoded = pc.replace_substring(decoded, symbol, letter)
    return pc.if_else(
        pc.utf8_is_digit(words), words, _collapse_repeated_letters(decoded)
    )


def _build_vocabulary(words: Words) -> tuple[pa.Array, np.ndarray]:
    raw_vocabulary, raw_word_ids = words.vocabulary()
    normalized = _normalize(raw_vocabulary.view(pa.string())).dictionary_encode()
    return normalized.dictionary, normalized.indices.to_numpy()[raw_word_ids]


def _find_hits(words: Words, lexicon: Lexicon) -> _LexiconHits:
    vocabulary, word_ids = _build_vocabulary(words)
    term_ids, edits = lexicon.look_up(vocabulary)
    word_indices = np.flatnonzero((term_ids != NO_TERM)[word_ids])
    doc_indices = np.searchsorted(words.bounds, word_indices, "right") - 1
    return _LexiconHits(
        word_indices,
        doc_indices,
        (term_ids * (MAX_EDITS + 1) + edits)[word_ids[word_indices]],
    )


def context_score(left_context: str, right_context: str) -> float:
    """Return a hit's weight multiplier: lower in quotes or reported speech, higher in second-person address."""
    open_quote = _OPEN_QUOTE.search(left_context)
    is_quoted = open_quote and (
        open_quote[0].lstrip("\n").startswith(">") or _CLOSE_QUOTE.search(right_context)
    )
    preceding_words = re.findall(
        r"\w+", re.split(r"[.!?\n]", left_context)[-1].lower()
    )[-_CUE_WINDOW_WORDS:]
    if not _REPORTING_CUES.isdisjoint(preceding_words):
        return _REPORTED * (_QUOTED if is_quoted else 1.0)
    return (
        _QUOTED
        if is_quoted
        else 1.0 if _SECOND_PERSON_CUES.isdisjoint(preceding_words) else _ADDRESSED
    )


def _get_context(words: Words, word_index: int, doc_index: int) -> tuple[str, str]:
    """Return a word's left and right context. Typographic quotes are tokenized with the word but count as context."""
    start = words.starts[word_index]
    stop = words.stops[word_index]
    doc_start, doc_stop = words.text_bounds[doc_index : doc_index + 2]
    offsets = (
        max(start - _CONTEXT_BYTES, doc_start),
        start,
        stop,
        min(stop + _CONTEXT_BYTES, doc_stop),
    )
    left, word, right = (
        words.data[a:b].tobytes().decode(errors="ignore") for a, b in pairwise(offsets)
    )
    return (
        left + word.removesuffix(word.lstrip(_DECORATIVE_CHARS)),
        word.removeprefix(word.rstrip(_DECORATIVE_CHARS)) + right,
    )


def _extract_features(
    texts: pa.Array, lexicon: Lexicon, weights: np.ndarray
) -> np.ndarray:
    """Return one feature row per text.

    The columns are the intercept, the maximum hit score, and ``log1p`` of the summed hit scores in total, per 100
    words and in the highest-scoring passage.
    """
    words = split_words(texts, _WORD_BYTE_CLASSES)
    hits = _find_hits(words, lexicon)
    hit_scores = weights.take(hits.kinds)
    for hit in np.flatnonzero(hit_scores):
        hit_scores[hit] *= context_score(
            *_get_context(words, hits.places[hit], hits.owners[hit])
        )
    prefix_sums = np.append(0, np.cumsum(hit_scores))
    passage_ends = np.searchsorted(
        hits.places,
        np.minimum(hits.places + _PASSAGE_WORDS, words.bounds[hits.owners + 1]),
    )
    max_hit_score, max_passage_score = np.zeros((2, len(texts)))
    np.maximum.at(max_hit_score, hits.owners, hit_scores)
    np.maximum.at(
        max_passage_score,
        hits.owners,
        (prefix_sums[passage_ends] - prefix_sums[:-1]).round(6),
    )
    total_score = np.bincount(hits.owners, hit_scores, len(texts))
    log_features = np.log1p(
        [total_score, 100 * total_score / (words.counts + 10), max_passage_score]
    )
    return np.column_stack([np.ones(len(texts)), max_hit_score, *log_features])


def _emit_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches):
        words = split_words(docs["text"], _WORD_BYTE_CLASSES)
        vocabulary, word_ids = _build_vocabulary(words)
        doc_indices = words.owners
        context_hashes = hash_ngrams(np.insert(words.hashes(), words.bounds, 0), 3)[
            np.arange(len(doc_indices)) + doc_indices
        ]
        yield pa.record_batch(
            {
                "word": vocabulary.take(word_ids),
                "toxic": docs["toxic"].take(doc_indices),
                "context": context_hashes.astype("i4"),
            }
        )


def _learn_terms(
    sample_df: DataFrame, max_terms: int, scratch: ScratchTables
) -> list[str]:
    contexts_df = sample_df.mapInArrow(
        _emit_contexts, "word string, toxic boolean, context int"
    )
    counts_df = scratch.store(
        contexts_df.distinct()
        .groupBy("word")
        .agg(count_if("toxic").alias("bad"), count("*").alias("seen"))
    )
    toxic_count, total_count, vocab_size = counts_df.agg(
        F.sum("bad"), F.sum("seen"), count("*")
    ).first()
    if not toxic_count or toxic_count == total_count:
        return []
    stems = (
        when(length("word") > n, concat(F.left("word", lit(n)), lit(STEM_WILDCARD)))
        for n in _STEM_LENGTHS
    )
    valid_words_df = counts_df.filter(
        length("word").between(1, MAX_TERM_LENGTH)
        & ~contains("word", lit(STEM_WILDCARD))
    )
    terms = valid_words_df.withColumn(
        "term", explode(array_compact(array("word", *stems)))
    ).groupBy("term")
    terms = terms.agg(
        F.sum("bad").alias("bad"),
        F.sum("seen").alias("seen"),
        expr("count_if(bad > 0) AS words"),
    )
    toxic_rate = toxic_count / total_count
    log_likelihood_ratio = expr(
        f"bad * ln(bad / seen / {toxic_rate}D) + coalesce((seen - bad) * ln((1 - bad / seen) / {1 - toxic_rate}D), 0)"
    )
    selected_df = (
        terms.filter(
            ~col("term").endswith(STEM_WILDCARD) | (col("words") >= _MIN_WORDS_PER_STEM)
        ).filter(
            f"bad / {toxic_rate}D >= {_MIN_TOXIC_RATIO} * (seen - bad) / {1 - toxic_rate}D"
        )
        # Multiple-testing threshold: fewer than one term in the whole vocabulary should pass by chance.
        .filter(log_likelihood_ratio >= math.log(vocab_size))
    )
    return [
        row.term
        for row in selected_df.orderBy(log_likelihood_ratio.desc(), "term").take(
            max_terms
        )
    ]


def _count_hits(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    """Yield one row per hit, plus one row per document with its word count and ``kind`` set to ``NO_TERM``."""
    for docs in slice_batches(batches):
        words = split_words(docs["text"], _WORD_BYTE_CLASSES)
        hits = _find_hits(words, lexicon)
        yield pa.record_batch(
            {
                "toxic": docs["toxic"],
                "kind": np.full(len(docs), NO_TERM),
                "n": words.counts,
            }
        )
        yield pa.record_batch(
            {
                "toxic": docs["toxic"].take(hits.owners),
                "kind": hits.kinds,
                "n": np.ones_like(hits.kinds),
            }
        )


def _learn_weights(sample_df: DataFrame, lexicon: Lexicon) -> np.ndarray:
    hits_df = sample_df.mapInArrow(
        partial(_count_hits, lexicon=lexicon), "toxic boolean, kind long, n long"
    )
    counts = np.zeros((2, len(lexicon.terms) * (MAX_EDITS + 1) + 1))
    for toxic, kind, n in hits_df.groupBy("toxic", "kind").sum("n").collect():
        counts[int(toxic), kind] = n
    word_counts = np.maximum(counts[:, NO_TERM], 1)
    clean, toxic = (counts[:, :NO_TERM] / word_counts[:, None]).reshape(
        2, len(lexicon.terms), MAX_EDITS + 1
    )
    smoothing = 0.5 / word_counts[0] / np.sqrt(_PRIOR_RATIOS)
    ratios = (toxic + smoothing * _PRIOR_RATIOS) / (clean + smoothing)
    # Ratios up to 2 get zero weight, because common words reach that level through topic differences alone.
    return (np.log(ratios / 2) / np.log(_PRIOR_RATIOS[0] / 2)).clip(0, 1)


def _emit_features(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches):
        features = _extract_features(docs["text"], lexicon, weights)
        feature_lists = to_list_array(
            features.ravel(), np.arange(len(docs) + 1) * features.shape[1]
        )
        yield pa.record_batch({"toxic": docs["toxic"], "features": feature_lists})


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_coefficients(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with a unit Gaussian prior, using damped Newton steps on the log loss.

    All coefficients but the intercept are constrained to be non-negative, so more evidence never lowers a score.
    """
    coefficients = _PRIOR_COEFFICIENTS.copy()
    for _ in range(100):
        scores = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (sample_weights * (scores - targets))
            + coefficients
            - _PRIOR_COEFFICIENTS
        )
        hessian = (
            features.T * sample_weights * scores * (1 - scores)
        ) @ features + np.eye(len(coefficients))
        free_mask = (coefficients != 0) | (gradient < 0)
        step = np.linalg.solve(
            hessian[np.ix_(free_mask, free_mask)], gradient[free_mask]
        )
        coefficients[free_mask] -= step / max(1.0, np.abs(step).max())
        coefficients[1:] = coefficients[1:].clip(min=0)
    return coefficients


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    docs_per_label: int = 5_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Train on about ``docs_per_label`` documents per class. ``labels`` has the columns ``doc_id`` and ``toxic``.

    The lexicon contains ``known_terms`` plus up to ``max_terms`` learned terms. Null labels and labels with no
    matching document are ignored. A document with several labels is toxic if any of them is, and duplicate ids
    are deduplicated by keeping the greatest text. If either class has no examples, only the known terms are used.
    """
    spark = docs.sparkSession
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    texts_df = select_text_columns(docs).withColumn("text", make_valid_utf8("text"))
    with ScratchTables(spark) as scratch:
        doc_labels = scratch.store(
            doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        raw_sample_df = texts_df.join(
            broadcast(sample_per_label(doc_labels, "toxic", docs_per_label)), "doc_id"
        )
        sample_df = scratch.store(
            deduplicate_by_key(raw_sample_df, "doc_id", "text").repartition(
                get_full_parallelism(spark), "doc_id"
            )
        )
        seed_terms = [
            normalized + STEM_WILDCARD * term.endswith(STEM_WILDCARD)
            for term in known_terms
            for normalized in _normalize(pa.array([term])).to_pylist()
        ]
        lexicon = Lexicon(
            list(
                dict.fromkeys(
                    [*seed_terms, *_learn_terms(sample_df, max_terms, scratch)]
                )
            )
        )
        weights = _learn_weights(sample_df, lexicon)
        examples = sample_df.mapInArrow(
            partial(_emit_features, lexicon=lexicon, weights=weights),
            "toxic boolean, features array<double>",
        ).toArrow()
        class_counts = np.array(
            doc_labels.selectExpr("count_if(NOT toxic)", "count_if(toxic)").first()
        )
    targets = examples["toxic"].to_numpy().astype(np.int64)
    # Reweight the examples to the class distribution of all labelled documents, so sampling does not inflate scores.
    sample_weights = (
        class_counts[targets]
        / np.bincount(targets)[targets]
        * len(targets)
        / max(class_counts.sum(), 1)
    )
    features = (
        pc.list_flatten(examples["features"])
        .to_numpy()
        .reshape(len(targets), len(_PRIOR_COEFFICIENTS))
    )
    return ToxicityModel(
        lexicon, weights, _fit_coefficients(features, targets, sample_weights)
    )


def _score_batches(
    batches: Iterator[pa.RecordBatch], model: ToxicityModel
) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches, size=2**22):
        scores = _sigmoid(
            _extract_features(docs["text"], model.lexicon, model.weights)
            @ model.coefficients
        )
        yield pa.record_batch({"doc_id": docs["doc_id"], "score": scores})


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the estimated probability (0 to 1) that the text as a whole is toxic.

    Null and empty texts get the same low score as a text with no hits. Rows are scored independently, so duplicate
    rows and null ids are preserved. Other columns are ignored, and empty input produces an empty result.
    """
    texts_df = select_text_columns(docs).withColumn("text", make_valid_utf8("text"))
    return texts_df.mapInArrow(
        partial(_score_batches, model=model), "doc_id long, score double"
    )
