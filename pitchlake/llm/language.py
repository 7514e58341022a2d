"""Language identification with bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of its typical byte n-grams. The filters share their hash functions and are stored
transposed, with one bit per language in every slot, so ANDing an n-gram's slots gives a bitmask of all languages
that contain it. The predicted language is the one with the highest hit rate, after correcting for each filter's
false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, make_valid_utf8

from pitchlake.llm.arrays import (
    sliding_uint64,
    from_binary_array,
    mix64,
    sizes_to_parent_indices,
    slice_batches,
)
from pitchlake.llm.tables import ScratchTables, sample_per_label, select_text_columns

UNDETERMINED = "und"

_NGRAM_BYTE_LENGTHS = (3, 5)
_NUM_PROBES = 2
_LANGUAGES_PER_PLANE = 8
_SPACE = ord(" ")
_NON_LETTER_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the integer-encoded n-grams of the lowercased texts and their text indices.

    Texts are padded with a space at both ends, and runs of ASCII digits, punctuation and whitespace collapse to
    a single space.
    """
    data, offsets = from_binary_array(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_NON_LETTER_TO_SPACE), np.uint8)
    data = np.insert(data, np.repeat(offsets, 2)[1:-1], _SPACE)
    starts = offsets[:-1] + 2 * np.arange(len(texts))
    keep_mask = (data != _SPACE) | np.roll(data != _SPACE, 1)
    keep_mask[starts] = True
    text_indices = sizes_to_parent_indices(
        np.add.reduceat(keep_mask, starts, dtype=np.int64)
    )
    windows = sliding_uint64(data[keep_mask])
    for length in _NGRAM_BYTE_LENGTHS:
        in_bounds = text_indices[: 1 - length] == text_indices[length - 1 :]
        yield windows[: 1 - length][in_bounds] & np.uint64(
            256**length - 1
        ), text_indices[: 1 - length][in_bounds]


def _hash_to_slots(ngrams: np.ndarray, slots: int) -> np.ndarray:
    """Hash each n-gram to its filter slots, one column per probe. ``slots`` must be a power of two."""
    return mix64(ngrams).view(np.uint32).reshape(-1, _NUM_PROBES) & np.uint32(slots - 1)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Bit b of ``planes[p, slot]`` belongs to the filter for ``languages[8 * p + b]``."""

    languages: tuple[str, ...]
    planes: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Return the probability that each language's filter matches an n-gram that was never inserted."""
        fill_ratios = [
            np.bincount(plane, minlength=256) @ _BYTE_TO_BITS / len(plane)
            for plane in self.planes
        ]
        return np.concatenate(fill_ratios)[: len(self.languages)] ** _NUM_PROBES

    def hit_rates(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of each text's n-grams that match each language's filter."""
        hits = np.zeros((len(texts), len(self.planes), _LANGUAGES_PER_PLANE))
        totals = np.zeros(len(texts))
        for ngrams, text_indices in _extract_ngrams(texts):
            slots = _hash_to_slots(ngrams, self.planes.shape[1])
            totals += np.diff(np.searchsorted(text_indices, np.arange(len(texts) + 1)))
            for plane_index, plane in enumerate(self.planes):
                masks = np.bitwise_and(*plane.take(slots).T)
                histogram = np.bincount(
                    text_indices << 8 | masks, minlength=256 * len(texts)
                )
                hits[:, plane_index] += histogram.reshape(-1, 256) @ _BYTE_TO_BITS
        return (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.maximum(totals, 1)[:, None]
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, size=2**21):
        for language in batch["lang"].unique():
            for ngrams, _ in _extract_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                unique_ngrams, counts = np.unique(
                    ngrams.view(np.int64), return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(counts)),
                        "gram": unique_ngrams,
                        "n": counts,
                    }
                )


def _set_bits(
    batches: Iterator[pa.RecordBatch], languages: tuple[str, ...], slots: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        plane, bit = np.divmod(
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy(),
            _LANGUAGES_PER_PLANE,
        )
        for slot in _hash_to_slots(batch["gram"].to_numpy(), slots).T:
            yield pa.record_batch(
                {"cell": plane.astype(np.int64) * slots + slot, "mask": 1 << bit}
            )


def train_language_filters(
    docs: DataFrame,
    docs_per_language: int = 4_000,
    slot_bits: int = 19,
    min_rate_ratio: float = 0.25,
) -> LanguageFilters:
    """Train a Bloom filter for each value of ``lang`` on a sample of about ``docs_per_language`` full texts.

    An n-gram is added to a language's filter if its rate in that language is at least ``min_rate_ratio`` times its
    highest rate in any language, which excludes quoted foreign sentences. It must also meet a minimum rate that keeps
    each filter of ``2 ** slot_bits`` bits at most half full. Rows without a language or a text are ignored.
    """
    slots = 2**slot_bits
    labelled = docs.select(
        "doc_id", make_valid_utf8("text").alias("text"), col("lang").cast("string")
    )
    sample = sample_per_label(labelled, "lang", docs_per_language).select(
        "lang", "text"
    )
    with ScratchTables(docs.sparkSession) as scratch:
        partial_counts = sample.mapInArrow(
            _count_ngrams, "lang string, gram long, n long"
        )
        counts = scratch.store(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        languages = tuple(
            row.lang
            for row in sorted(totals.collect(), key=lambda row: (-row.total, row.lang))
        )
        rates = counts.join(broadcast(totals), "lang").withColumn(
            "rate", col("n") / col("total")
        )
        typical_ngrams = (
            rates.filter(col("rate") >= 2 * _NUM_PROBES / slots)
            .withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
            .filter(col("rate") >= min_rate_ratio * col("highest"))
        )
        bits = typical_ngrams.mapInArrow(
            partial(_set_bits, languages=languages, slots=slots), "cell long, mask int"
        )
        cells = bits.groupBy("cell").agg(bit_or("mask").alias("mask")).toArrow()
    languages = languages or (UNDETERMINED,)
    planes = np.zeros((-(-len(languages) // _LANGUAGES_PER_PLANE), slots), np.uint8)
    planes.flat[cells["cell"].to_numpy()] = cells["mask"].to_numpy()
    return LanguageFilters(languages, planes)


def _predict(
    batches: Iterator[pa.RecordBatch], filters: LanguageFilters
) -> Iterator[pa.RecordBatch]:
    false_positive_rates = filters.false_positive_rates()
    for batch in slice_batches(batches, size=2**17):
        scores = (filters.hit_rates(batch["text"]) - false_positive_rates) / (
            1 - false_positive_rates
        )
        has_letter = pc.match_substring_regex(batch["text"], r"\pL").fill_null(False)
        predictions = pa.array(filters.languages).take(scores.clip(0, 1).argmax(axis=1))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
                "score": pc.if_else(has_letter, scores.max(axis=1).clip(0, 1), 0.0),
            }
        )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict the language of each document, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the fraction of the full text's n-grams that match the predicted language, corrected for false
    positives, so texts in unknown languages score low. Null texts and texts without letters get ``und`` with score 0,
    as do all texts if there was no training data. Ties resolve to the language with the most training text. Rows are
    scored independently, so duplicate rows and null ids are preserved. Other columns are ignored.
    """
    texts = select_text_columns(docs).withColumn("text", make_valid_utf8("text"))
    return texts.mapInArrow(
        partial(_predict, filters=filters),
        "doc_id long, lang_pred string, score double",
    )
