"""Fuzzy lexicon lookup that runs each word's Levenshtein automaton over a trie of terms.

The automata use bit-parallel simulation with one bit per word position (Wu and Manber, 1992), vectorized over words.
A trie branch is pruned as soon as the automaton has no active state within the edit distance its terms allow.
An edit is an insertion, deletion, substitution or transposition of adjacent letters (Schulz and Mihov, 2002).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchlake.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)

STEM_WILDCARD = "*"
MAX_EDITS = 2
MAX_TERM_LENGTH = 27
NO_TERM = -1

_STEP_BATCH_SIZE = 2**16


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term: 1 for five to seven letters, 2 for eight or more.

    Stems and shorter terms must match exactly, because they are one edit away from too many harmless words.
    """
    return (
        0
        if term.endswith(STEM_WILDCARD) or len(term) < 5
        else 1 if len(term) < 8 else MAX_EDITS
    )


class Lexicon:
    """A trie of terms. A term ending in ``*`` is a stem and matches every word with that prefix."""

    def __init__(self, terms: Sequence[str]):
        if any(
            not 0 < len(term.removesuffix(STEM_WILDCARD)) <= MAX_TERM_LENGTH
            for term in terms
        ):
            raise ValueError(f"a term must have 1 to {MAX_TERM_LENGTH} characters")
        self.terms = tuple(terms)
        edit_budgets = {"": 0}
        for term in terms:
            for length in range(1, len(term.removesuffix(STEM_WILDCARD)) + 1):
                edit_budgets[term[:length]] = max(
                    edit_budgets.get(term[:length], 0), allowed_edits(term)
                )
        prefixes = sorted(edit_budgets, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        self._depth = len(prefixes[-1])
        self._budgets = np.array([edit_budgets[prefix] for prefix in prefixes])
        self._fanouts = np.bincount(
            [node_ids[prefix[:-1]] for prefix in prefixes[1:]], minlength=len(prefixes)
        )
        self._first_children = 1 + sizes_to_offsets(self._fanouts)
        last_letters = [ord(prefix[-1:] or "\0") for prefix in prefixes]
        self._alphabet, self._letters = np.unique(last_letters, return_inverse=True)
        self._words, self._stems = np.full((2, len(prefixes)), NO_TERM)
        for term_id, term in enumerate(terms):
            (self._stems if term.endswith(STEM_WILDCARD) else self._words)[
                node_ids[term.removesuffix(STEM_WILDCARD)]
            ] = term_id
        n_shallow_nodes = sum(len(prefix) <= MAX_EDITS for prefix in prefixes)
        self._words_at_once = max(
            64, _STEP_BATCH_SIZE // max(len(self._alphabet), n_shallow_nodes)
        )

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's best matching term, or ``NO_TERM``, and the edit distance to it.

        An exact match takes precedence, then the longest stem, then the nearest term. Ties resolve to the first listed.
        """
        term_ids = np.full(len(words), NO_TERM)
        edits = np.zeros(len(words), np.int64)
        for start in range(0, len(words), self._words_at_once):
            matches = self._matches(words.slice(start, self._words_at_once))
            word, distance, _, term = matches[:, np.lexsort(matches[::-1])]
            is_best = np.diff(word, prepend=-1) != 0
            term_ids[start + word[is_best]], edits[start + word[is_best]] = (
                term[is_best],
                distance[is_best],
            )
        return term_ids, edits

    def _letter_masks(self, words: pa.Array, width: int) -> np.ndarray:
        """Build a bitmask per word and alphabet letter, with bit i + 1 set if the letter occurs at position i."""
        code_points = (
            words.to_numpy(zero_copy_only=False)
            .astype(f"U{width}")
            .view(np.uint32)
            .reshape(-1, width)
        )
        letter_ids = np.full(self._alphabet[-1] + 2, len(self._alphabet))
        letter_ids[self._alphabet] = np.arange(len(self._alphabet))
        masks = np.zeros((len(words), len(self._alphabet) + 1), np.uint32)
        flat_indices = (
            letter_ids.take(code_points.T, mode="clip")
            + np.arange(len(words)) * masks.shape[1]
        )
        for position, indices in enumerate(flat_indices):
            masks.reshape(-1)[indices] |= 2 << position
        return masks

    def _matches(self, words: pa.Array) -> np.ndarray:
        """Return one column per match: word index, edit distance, remaining width after a stem, and term index."""
        # Truncation is safe: a word of this width is still too long to match any non-stem term.
        width = self._depth + MAX_EDITS + 1
        masks = self._letter_masks(words, width)
        accept_masks = np.uint32(1) << np.minimum(
            pc.utf8_length(words).to_numpy(), width
        ).astype(np.uint32)
        word = np.arange(len(words))
        node = np.zeros(len(words), np.int64)
        # Bit i of states[d] is set if the word's first i letters are within d edits of the node's prefix.
        states = np.tile(
            np.array([[(2 << d) - 1] for d in range(MAX_EDITS + 1)], np.uint32),
            len(words),
        )
        # Bit i of transpositions[d] carries into states[d + 1] at the next node if its letter completes the swap.
        transpositions = np.zeros_like(states[1:])
        matches = [np.zeros((4, 0), np.int64)]
        for depth in range(1, self._depth + 1):
            fanouts = self._fanouts[node]
            parents = sizes_to_parent_indices(fanouts)
            word = word[parents]
            node = concat_ranges(self._first_children[node], fanouts)
            prev_states = states.take(parents, 1)
            match_masks = masks.take(word * masks.shape[1] + self._letters[node])
            states = prev_states << 1 & match_masks
            states[1:] |= transpositions.take(parents, 1) & match_masks << 1
            for d in range(1, MAX_EDITS + 1):
                states[d] |= (
                    prev_states[d - 1] | prev_states[d - 1] << 1 | states[d - 1] << 1
                )
            states &= 2 * accept_masks[word] - 1
            active = np.flatnonzero((states == 0).sum(axis=0) <= self._budgets[node])
            word = word[active]
            node = node[active]
            states = states.take(active, 1)
            transpositions = prev_states[:-1].take(active, 1) << 2 & match_masks[active]

            stem_hits = np.flatnonzero(
                (self._stems[node] != NO_TERM) & (states[0] != 0)
            )
            matches.append(
                np.stack(
                    np.broadcast_arrays(
                        word[stem_hits], 0, width - depth, self._stems[node[stem_hits]]
                    )
                )
            )
            edits = (states & accept_masks[word] == 0).sum(axis=0)
            word_hits = np.flatnonzero(
                (self._words[node] != NO_TERM) & (edits <= allowed_edits(" " * depth))
            )
            matches.append(
                np.stack(
                    np.broadcast_arrays(
                        word[word_hits],
                        edits[word_hits],
                        0,
                        self._words[node[word_hits]],
                    )
                )
            )
        return np.concatenate(matches, axis=1)
