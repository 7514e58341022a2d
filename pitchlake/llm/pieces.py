"""A SentencePiece vocabulary and the lattice of all possible segmentations of a batch of texts."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from pitchlake.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    mix64,
    sizes_to_parent_indices,
    concat_ranges,
    to_binary_array,
)

_SPACE_MARK = "▁"
_NO_PIECE = -1
# UTF-8 character length, indexed by lead byte; 0 for continuation bytes.
_UTF8_LENGTH_BY_LEAD_BYTE = np.repeat([1, 0, 2, 3, 4], [128, 64, 32, 16, 16])


class PieceVocabulary:
    """The pieces of a SentencePiece model with byte fallback, each with a log-weight.

    A unigram model provides its own weights. A BPE model only ranks its pieces by merge frequency, so the ranks are
    converted to weights using Zipf's law. Texts are not normalized, so encoding and decoding round-trip exactly.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(model.is_byte(self.byte_ids.tolist())):
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot spell every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        piece_bytes = {
            i: model.id_to_piece(i).replace(_SPACE_MARK, " ").encode()
            for i in normal_ids
        }
        fallback_bytes = {int(i): bytes([byte]) for byte, i in enumerate(self.byte_ids)}
        self.spellings = pa.array(
            [piece_bytes.get(i) or fallback_bytes.get(i, b"") for i in ids]
        )
        self.adds_space = model.encode("a", out_type=str)[0].startswith(_SPACE_MARK)

        scores = np.array(model.get_score(normal_ids))
        if np.array_equal(scores, scores.round()):
            frequencies = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(frequencies / frequencies.sum())
        self.log_weights = np.full(len(ids), scores.min())
        self.log_weights[normal_ids] = scores

        node_ids = {b"": 0}
        for piece in piece_bytes.values():
            for length in range(1, len(piece) + 1):
                node_ids.setdefault(piece[:length], len(node_ids))
        self._trie_edges = np.array(
            [
                -1,
                *(
                    node_ids[prefix[:-1]] << 8 | prefix[-1]
                    for prefix in node_ids
                    if prefix
                ),
            ]
        )
        self._trie_pieces = np.full(len(node_ids), _NO_PIECE)
        self._trie_pieces[[node_ids[piece] for piece in piece_bytes.values()]] = (
            normal_ids
        )
        # Lookup table of the byte pairs that can be adjacent within one piece or character.
        self.joinable = np.tile(_UTF8_LENGTH_BY_LEAD_BYTE == 0, 256)
        self.joinable[
            [prefix[-2] << 8 | prefix[-1] for prefix in node_ids if len(prefix) > 1]
        ] = True

    def occurrences(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield the positions, ids and length of the pieces in ``data``, limited per position by ``max_lengths``.

        Shorter pieces are yielded first. Characters without a piece of their own use byte fallback.
        """
        trie = pd.Index(self._trie_edges)
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        matches = []
        needs_fallback = np.ones(len(data), bool)
        while len(positions):
            length = len(matches) + 1
            nodes = trie.get_indexer(nodes << 8 | data[positions + (length - 1)])
            hits = np.flatnonzero(
                (nodes >= 0) & (self._trie_pieces[nodes] != _NO_PIECE)
            )
            starts = positions[hits]
            matches.append((starts, self._trie_pieces[nodes[hits]], length))
            needs_fallback[
                starts[_UTF8_LENGTH_BY_LEAD_BYTE[data[starts]] == length]
            ] = False
            active = np.flatnonzero((nodes >= 0) & (max_lengths[positions] > length))
            positions = positions[active]
            nodes = nodes[active]
        yield np.flatnonzero(needs_fallback), self.byte_ids[data[needs_fallback]], 1
        yield from matches

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Decode each list of piece ids to bytes, removing the leading space added during encoding."""
        data, piece_offsets = from_binary_array(self.spellings.take(ids))
        offsets = piece_offsets[offsets]
        has_space = (
            (np.diff(offsets) > 0)
            & (np.append(data, 0)[offsets[:-1]] == ord(" "))
            & self.adds_space
        )
        return to_binary_array(
            np.delete(data, offsets[:-1][has_space]),
            offsets - sizes_to_offsets(has_space),
        )


class Lattice:
    """All segmentations of a batch of texts, each with a probability proportional to the product of its weights.

    Texts are split into chunks at boundaries that no piece can span, and identical chunks share their nodes. A path is
    a list of edges; ``piece_ids`` holds each edge's piece, and ``log_chances`` its log-probability given its node.
    """

    def __init__(self, texts: pa.Array, vocabulary: PieceVocabulary, alpha: float):
        data, self._text_bounds = from_binary_array(texts)
        needs_space = (np.diff(self._text_bounds) > 0) & vocabulary.adds_space
        data = np.insert(data, self._text_bounds[:-1][needs_space], ord(" "))
        self._text_bounds = self._text_bounds + sizes_to_offsets(needs_space)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[self._text_bounds] = True
        self._chunk_bounds = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, self._chunk_bounds).dictionary_encode()
        chunk_bytes, node_offsets = from_binary_array(chunks.dictionary)
        self._chunk_nodes = node_offsets[chunks.indices.to_numpy()]
        self._end = len(chunk_bytes)
        self._add_edges(chunk_bytes, node_offsets, vocabulary)
        self._add_chances(node_offsets, alpha * vocabulary.log_weights)

    def _add_edges(
        self,
        chunk_bytes: np.ndarray,
        node_offsets: np.ndarray,
        vocabulary: PieceVocabulary,
    ) -> None:
        remaining = np.repeat(node_offsets[1:], np.diff(node_offsets)) - np.arange(
            len(chunk_bytes)
        )
        matches = list(vocabulary.occurrences(chunk_bytes, remaining))
        degrees = np.bincount(
            np.concatenate([nodes for nodes, _, _ in matches]),
            minlength=len(chunk_bytes),
        )
        self._edge_bounds, self._sources = sizes_to_offsets(
            degrees
        ), sizes_to_parent_indices(degrees)
        self.piece_ids, self._lengths = np.empty((2, len(self._sources)), np.int32)
        # Fill each node's edges in reverse so that the longest, and therefore most likely, piece comes first.
        cursors = self._edge_bounds[1:].copy()
        for nodes, ids, length in matches:
            cursors[nodes] = edges = cursors[nodes] - 1
            self.piece_ids[edges], self._lengths[edges] = ids, length
        self._targets = np.where(
            self._lengths == remaining[self._sources],
            self._end,
            self._sources + self._lengths,
        )

    def _add_chances(self, node_offsets: np.ndarray, log_weights: np.ndarray) -> None:
        """Compute edge probabilities with a backward pass that sums path weights from each node to its chunk's end."""
        degrees = np.diff(self._edge_bounds)
        sizes = np.diff(node_offsets)
        log_beta, self.log_chances = np.zeros(self._end + 1), np.empty(
            len(self._sources)
        )
        nodes = node_offsets[1:] - 1
        while len(nodes):
            counts = degrees[nodes]
            edges = concat_ranges(self._edge_bounds[nodes], counts)
            starts = sizes_to_offsets(counts)[:-1]
            scores = log_weights[self.piece_ids[edges]] + log_beta[self._targets[edges]]
            max_scores = np.maximum.reduceat(scores, starts)
            scores -= np.repeat(max_scores, counts)
            log_sums = np.log(np.add.reduceat(np.exp(scores), starts))
            log_beta[nodes], self.log_chances[edges] = (
                max_scores + log_sums,
                scores - np.repeat(log_sums, counts),
            )
            nodes = nodes[sizes > 1] - 1
            sizes = sizes[sizes > 1] - 1

        cumulative = np.exp(self.log_chances)
        cumulative[self._edge_bounds[1:] - 1] = np.inf
        edges = self._edge_bounds[:-1]
        while len(edges := edges[cumulative[edges] < np.inf] + 1):
            cumulative[edges] += cumulative[edges - 1]
        self._cumulative = cumulative

    def alternatives(self, edge: int) -> list[tuple[int, float]]:
        """Return the other edges leaving the same node, with their log-probabilities."""
        node = self._sources[edge]
        siblings = range(*self._edge_bounds[node : node + 2])
        return [
            (sibling, self.log_chances.item(sibling))
            for sibling in siblings
            if sibling != edge
        ]

    def complete(
        self, prefixes: dict[int, np.ndarray], seeds: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Extend path prefixes, keyed by text index, to full paths by sampling edges according to their probabilities.

        Each random draw depends only on the text's seed and the position in it, not on the rest of the batch.
        """
        text_ids = np.fromiter(prefixes, np.int64)
        prefix_ends = self._text_bounds[text_ids] + np.array(
            [self._lengths[edges].sum() for edges in prefixes.values()], int
        )
        text_ends = self._text_bounds[text_ids + 1]
        first_chunks = np.searchsorted(self._chunk_bounds, prefix_ends)
        counts = np.searchsorted(self._chunk_bounds, text_ends) - first_chunks
        chunks = concat_ranges(first_chunks, counts)
        resume_nodes = np.array(
            [
                self._targets[edges[-1]] if len(edges) else self._end
                for edges in prefixes.values()
            ],
            int,
        )
        nodes = np.concatenate([resume_nodes, self._chunk_nodes[chunks]])
        positions = np.concatenate([prefix_ends, self._chunk_bounds[chunks]])
        seed_offsets = seeds.view(np.int64)[text_ids] - self._text_bounds[text_ids]
        seed_offsets = np.concatenate([seed_offsets, np.repeat(seed_offsets, counts)])

        sampled_edges = np.full(self._text_bounds[-1], -1, np.int32)
        while len(active := np.flatnonzero(nodes != self._end)):
            nodes = nodes[active]
            positions = positions[active]
            seed_offsets = seed_offsets[active]
            draws = (mix64((positions + seed_offsets).view(np.uint64)) >> 11).view(
                np.int64
            ) * 2.0**-53
            edges = self._edge_bounds[nodes]
            pending = np.flatnonzero(draws >= self._cumulative[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[draws[pending] >= self._cumulative[edges[pending]]]
            sampled_edges[positions] = edges
            nodes = self._targets[edges]
            positions = positions + self._lengths[edges]
        starts = np.flatnonzero(sampled_edges >= 0)
        edges, spans = sampled_edges[starts], np.searchsorted(
            starts, np.column_stack([prefix_ends, text_ends])
        )
        return {
            i: np.append(prefixes[i], edges[start:stop])
            for i, (start, stop) in zip(prefixes, spans)
        }
