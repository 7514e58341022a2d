"""Vectorized word tokenization and hashing for batches of texts, operating directly on the UTF-8 bytes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pitchlake.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    sliding_uint64,
    from_binary_array,
    mix64,
    sizes_to_parent_indices,
    concat_ranges,
    to_binary_array,
)

WHITESPACE = b" \t\n\v\f\r"


def build_byte_classes(separators: bytes, apart: bytes = b"") -> bytes:
    """Build a lookup table for ``split_words``: ``separators`` are dropped, and a run of ``apart`` is its own word."""
    return bytes(
        0 if byte in separators else 2 if byte in apart else 1 for byte in range(256)
    )


WHITESPACE_BYTE_CLASSES = build_byte_classes(WHITESPACE)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, where word i is ``data[starts[i]:stops[i]]``.

    ``bounds`` holds each text's word offsets, and ``text_bounds`` its byte offsets.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return sizes_to_parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunks = sliding_uint64(self.data)
        lengths = self.stops - self.starts

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            remaining_bytes = remaining_bytes.astype(np.uint64)
            return mix64(
                (chunks[starts] << (64 - 8 * np.minimum(remaining_bytes, 8)))
                + remaining_bytes * GOLDEN_GAMMA
            )

        hashes = hash_chunks(self.starts, lengths)
        long_word_indices = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                self.starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            ),
        )
        return hashes

    def vocabulary(self) -> tuple[pa.BinaryArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        offsets = np.append(np.column_stack([self.starts, self.stops]), len(self.data))
        encoded = (
            to_binary_array(self.data, offsets)
            .take(np.arange(0, len(offsets) - 1, 2))
            .dictionary_encode()
        )
        return encoded.dictionary, encoded.indices.to_numpy()

    def excerpts(
        self, start_indices: np.ndarray, word_counts: np.ndarray | int
    ) -> pa.BinaryArray:
        """Return the text spans that begin at the words at ``start_indices`` and contain ``word_counts`` words."""
        starts = self.starts[start_indices]
        lengths = self.stops[start_indices + word_counts - 1] - starts
        return to_binary_array(
            self.data[concat_ranges(starts, lengths)], sizes_to_offsets(lengths)
        )


def split_words(
    texts: pa.Array, byte_classes: bytes = WHITESPACE_BYTE_CLASSES
) -> Words:
    """Split texts into words, defined as maximal runs of one non-separator byte class. Null texts have no words."""
    data, text_bounds = from_binary_array(texts)
    class_ids = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(class_ids[1:], class_ids[:-1], out=is_boundary[1:-1])
    is_boundary[text_bounds] = True
    run_offsets = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(class_ids[run_offsets[:-1]] != 0)
    starts = run_offsets[word_runs]
    return Words(
        data,
        text_bounds,
        starts,
        run_offsets[word_runs + 1],
        np.searchsorted(starts, text_bounds),
    )


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` consecutive words. The caller must handle n-grams that cross text boundaries."""
    num_ngrams = max(len(word_hashes) - width + 1, 0)
    ngram_hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, width):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += word_hashes[offset : offset + num_ngrams]
    return mix64(ngram_hashes)
