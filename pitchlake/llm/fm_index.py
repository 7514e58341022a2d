"""An FM-index over one shard of text, with vectorized search for many patterns at once.

The index (Ferragina and Manzini, 2000) stores neither the text nor its suffix array. It holds only the Burrows-Wheeler
transform, in a wavelet tree whose size is close to the text's entropy, and labels for a sample of the suffixes.
"""

import numpy as np

from pitchlake.llm.arrays import sizes_to_offsets

UNLABELLED = -1


class BitVector:
    """A packed bit vector that answers rank queries using a cumulative popcount per 64-bit block."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._blocks)).astype(np.int32)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._before.take(block) + np.bitwise_count(
            self._blocks.take(block) & low_mask
        )


class WaveletTree:
    """A wavelet tree over small integers. Splits are balanced by frequency, so common symbols use fewer bits."""

    def __init__(self, sequence: np.ndarray):
        offsets = sizes_to_offsets(np.bincount(sequence, minlength=2))
        lo = np.array([0])
        hi = np.array([len(offsets) - 1])
        bits, splits, children, shifts = [], [], [], []
        n_nodes = n_bits = n_ones = 0
        while len(lo):
            split = np.searchsorted(offsets, (offsets[lo] + offsets[hi]) // 2).clip(
                lo + 1, hi - 1
            )
            is_right = sequence >= np.repeat(
                split.astype(sequence.dtype), offsets[hi] - offsets[lo]
            )
            base_ranks = np.concatenate(
                [
                    n_bits
                    - n_ones
                    + sizes_to_offsets(offsets[split] - offsets[lo])[:-1],
                    n_ones + sizes_to_offsets(offsets[hi] - offsets[split])[:-1],
                ]
            )
            n_nodes = n_nodes + len(split)
            n_bits = n_bits + len(sequence)
            n_ones = n_ones + np.count_nonzero(is_right)

            # The next level stores all left children, then all right children. Leaves index into the sorted sequence.
            lo = np.concatenate([lo, split])
            hi = np.concatenate([split, hi])
            is_internal = hi - lo > 1
            sizes = offsets[hi] - offsets[lo]
            starts = np.where(
                is_internal,
                n_bits + sizes_to_offsets(sizes * is_internal)[:-1],
                offsets[lo],
            )
            sequence = np.concatenate(
                [sequence.compress(~is_right), sequence.compress(is_right)]
            )
            sequence = sequence[np.repeat(is_internal, sizes)]
            bits.append(is_right)
            splits.append(split)
            children.append(
                np.where(is_internal, n_nodes + np.cumsum(is_internal) - 1, -1)
                .reshape(2, -1)
                .T.ravel()
            )
            shifts.append((starts - base_ranks).reshape(2, -1).T.ravel())
            lo, hi = lo[is_internal], hi[is_internal]
        self._bits = BitVector(np.concatenate(bits))
        self._splits, self._children, self._shifts = (
            np.concatenate(levels).astype(np.int32)
            for levels in (splits, children, shifts)
        )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all symbols smaller than ``symbols[i]``, plus the equal ones before each of ``positions[:, i]``."""
        ranks = np.empty_like(positions)
        query_ids = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int32)
        while len(query_ids):
            is_right = symbols >= self._splits.take(node)
            branch = 2 * node + is_right
            ones = self._bits.rank(positions)
            zeros = positions - ones
            positions = zeros + is_right * (ones - zeros) + self._shifts.take(branch)
            node = self._children.take(branch)
            if len(done := np.flatnonzero(node < 0)):
                ranks[:, query_ids[done]] = positions[:, done]
                keep = np.flatnonzero(node >= 0)
                query_ids = query_ids[keep]
                symbols = symbols[keep]
                node = node[keep]
                positions = positions.take(keep, 1)
        return ranks


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions of a cyclic text, sorted by at least their next ``depth`` symbols."""
    ranks = text.astype(np.int64)
    order = None
    sorted_depth = 1
    while order is None or sorted_depth < depth:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        keys = ranks
        for i in range(1, 63 // rank_bits):
            keys = keys << rank_bits | np.roll(ranks, -i * sorted_depth)
        sorted_depth *= 63 // rank_bits
        order = np.argsort(keys)
        ranks[order] = sizes_to_offsets(np.diff(keys[order]) != 0)
    return order


class FMIndex:
    """An index for patterns of up to ``depth`` symbols in a text of 0-terminated passages of positive symbols.

    ``labels`` holds an integer for every position where a reportable match can start, and ``UNLABELLED``
    elsewhere. Only the labelled suffixes are sampled.
    """

    def __init__(self, text: np.ndarray, labels: np.ndarray, depth: int):
        suffix_array = _build_suffix_array(text, depth)
        labels = labels[suffix_array]
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._sampled = BitVector(labels != UNLABELLED)
        self._labels = np.append(labels[labels != UNLABELLED], UNLABELLED).astype(
            np.int32
        )

    def matching_statistics(
        self,
        query_text: np.ndarray,
        labels: np.ndarray,
        ends: np.ndarray,
        max_lengths: np.ndarray,
        is_indexed: np.ndarray,
        threshold: int,
    ) -> np.ndarray:
        """Return the length of the longest match in ``query_text`` ending at each of ``ends`` (exclusive).

        Lengths are capped at ``max_lengths``. Where ``is_indexed`` marks a query passage as part of the index, its
        self-match is excluded. For matches of ``threshold`` symbols or more, an occurrence counts only if its label
        is smaller than the entry in ``labels`` for the match's first symbol.
        """
        lengths = np.zeros(len(ends), np.int64)
        query_ids = np.arange(len(ends))
        intervals = np.tile([[0], [self._size]], len(ends))
        length = 0
        while len(query_ids):
            length += 1
            starts = ends[query_ids] - length
            intervals = self._transform.sorted_rank(query_text[starts], intervals)
            matched = intervals[1] - intervals[0] > is_indexed[query_ids]
            if length >= threshold:
                matched[matched] = (
                    self._smallest_labels(intervals[:, matched])
                    < labels[starts[matched]]
                )
            lengths[query_ids[matched]] = length
            keep = np.flatnonzero(matched & (max_lengths[query_ids] > length))
            query_ids = query_ids[keep]
            intervals = intervals.take(keep, 1)
        return lengths

    def _smallest_labels(self, intervals: np.ndarray) -> np.ndarray:
        start, stop = self._sampled.rank(intervals).astype(np.int64)
        unique_ranges, inverse = np.unique(start << 32 | stop, return_inverse=True)
        bounds = np.column_stack(
            [unique_ranges >> 32, unique_ranges & 0xFFFFFFFF]
        ).ravel()
        return np.minimum.reduceat(self._labels, bounds)[::2][inverse]
