"""SentencePiece encoding with multiple distinct sampled segmentations per text, and decoding.

Sampling uses the Gumbel-top-k trick: adding Gumbel noise to every segmentation's log-probability and taking the top
k samples without replacement. A* search finds the top k without enumerating the rest (Maddison et al., 2014; Kool
et al., 2019). A priority queue holds sets of segmentations, keyed by each set's maximum perturbed score, and a set
is split only when it reaches the front. The best path in an unexplored set is an ordinary sample from that set,
which the lattice draws for all texts in a batch at once.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import count
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, xxhash64

from pitchlake.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    mix64,
    slice_batches,
    to_list_array,
)
from pitchlake.llm.pieces import Lattice, PieceVocabulary
from pitchlake.llm.tables import select_text_columns

# Keep slices small: a lattice uses over 100x the memory of its input text.
_LATTICE_BYTES = 2**18
_SAMPLES_SCHEMA = (
    "doc_id long, sample_no long, token_ids array<int>, n_tokens long, log_prob double, log_inclusion double, "
    "round_trip boolean"
)


class _Sample(NamedTuple):
    path: np.ndarray
    log_prob: float


class _Branch(NamedTuple):
    """The set of paths that start with the edges ``stem`` followed by ``turn``. None has been emitted yet."""

    stem: np.ndarray
    turn: list[int]


class _PathDeviations(NamedTuple):
    """The paths that deviate from an emitted ``path`` at one of ``steps``; ``costs[s]`` is -log P(``path[:s]``)."""

    path: np.ndarray
    costs: np.ndarray
    steps: range

    def share(self) -> float:
        """Return the probability of these paths, conditional on following ``path`` up to the first of ``steps``."""
        return -math.expm1(self.costs[self.steps.start] - self.costs[self.steps.stop])


class _SegmentationSearch:
    """A* search state for one text. After each ``next_prefix``, call ``emit`` with a path sampled from that prefix."""

    def __init__(self, lattice: Lattice, seed: int):
        self.samples: list[_Sample] = []
        self._lattice = lattice
        self._random = Random(seed)
        self._serials = count()
        self._agenda: list[tuple[float, int, _Branch | _PathDeviations]] = []
        self._push(self._gumbel(0.0), _Branch(np.zeros(0, np.int32), []))

    def next_prefix(self) -> np.ndarray | None:
        """Return the edge prefix of the best path not yet emitted, or None if no paths remain."""
        while self._agenda and isinstance(self._agenda[0][2], _PathDeviations):
            self._split(*self._pop())
        if not self._agenda:
            return None
        prefix, branch_edges = self._agenda[0][2]
        return np.append(prefix, np.array(branch_edges, np.int32))

    def emit(self, path: np.ndarray) -> None:
        """Record ``path`` as a sample from the top branch and requeue the branch's other paths with a lower score."""
        score, (prefix, branch_edges) = self._pop()
        costs = np.append(0.0, -np.cumsum(self._lattice.log_chances[path]))
        self.samples.append(_Sample(path, 0.0 - costs[-1]))
        self._push_below(
            score,
            _PathDeviations(
                path, costs, range(len(prefix) + len(branch_edges), len(path))
            ),
        )

    def threshold(self) -> float:
        """Return the highest perturbed score among the paths not yet emitted."""
        return -self._agenda[0][0] if self._agenda else -math.inf

    def _split(self, score: float, deviations: _PathDeviations) -> None:
        """Sample the step and edge where the best path deviates. That branch keeps ``score``; the rest score lower."""
        path, costs, steps = deviations
        cost = costs[steps.start] - math.log1p(
            -self._random.random() * deviations.share()
        )
        step = (
            int(
                costs.searchsorted(
                    min(cost, math.nextafter(costs[steps.stop], 0)), "right"
                )
            )
            - 1
        )
        for remaining_steps in (range(steps.start, step), range(step + 1, steps.stop)):
            self._push_below(score, _PathDeviations(path, costs, remaining_steps))
        log_masses = {
            edge: log_prob - costs.item(step)
            for edge, log_prob in self._lattice.alternatives(path[step])
        }
        best_edge = max(log_masses, key=lambda edge: self._gumbel(log_masses[edge]))
        for edge, log_mass in log_masses.items():
            self._push(
                score if edge == best_edge else self._gumbel(log_mass, below=score),
                _Branch(path[:step], [edge]),
            )

    def _gumbel(self, log_mass: float, below: float = math.inf) -> float:
        """Sample a path set's maximum perturbed score: a Gumbel with location ``log_mass``, truncated at ``below``."""
        untruncated = log_mass - math.log(
            -math.log((self._random.getrandbits(52) + 0.5) / 2**52)
        )
        return min(untruncated, below) - math.log1p(math.exp(-abs(untruncated - below)))

    def _push_below(self, score: float, deviations: _PathDeviations) -> None:
        if (probability := deviations.share()) > 0:
            log_mass = math.log(probability) - deviations.costs.item(
                deviations.steps.start
            )
            self._push(self._gumbel(log_mass, below=score), deviations)

    def _push(self, score: float, paths: _Branch | _PathDeviations) -> None:
        heapq.heappush(self._agenda, (-score, next(self._serials), paths))

    def _pop(self) -> tuple[float, _Branch | _PathDeviations]:
        negated_score, _, paths = heapq.heappop(self._agenda)
        return -negated_score, paths


def _log_inclusion_prob(margins: np.ndarray) -> np.ndarray:
    """Return the log-probability that a Gumbel variable exceeds a threshold ``margins`` below its location."""
    return np.where(
        margins < -30, margins, np.log(-np.expm1(-np.exp(margins.clip(-30, 30))))
    )


def _encode(
    batches: Iterator[pa.RecordBatch],
    vocabulary: PieceVocabulary,
    samples: int,
    alpha: float,
) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches, size=_LATTICE_BYTES):
        lattice, seeds = Lattice(docs["text"], vocabulary, alpha), docs[
            "seed"
        ].to_numpy().view(np.uint64)
        searches = [_SegmentationSearch(lattice, seed) for seed in seeds.tolist()]
        for sample_index in range(samples):
            next_prefixes = (search.next_prefix() for search in searches)
            if not (
                prefixes := {
                    row: edges
                    for row, edges in enumerate(next_prefixes)
                    if edges is not None
                }
            ):
                break
            for row, path in lattice.complete(
                prefixes, mix64(seeds, sample_index)
            ).items():
                searches[row].emit(path)

        rows, sample_numbers, paths, log_probs, thresholds = zip(
            *(
                (row, sample_no, *sample, search.threshold())
                for row, search in enumerate(searches)
                for sample_no, sample in enumerate(search.samples, 1)
            )
        )
        ids = lattice.piece_ids[np.concatenate(paths)]
        offsets = sizes_to_offsets([len(path) for path in paths])
        sampled_docs = docs.take(pa.array(rows))
        yield pa.record_batch(
            {
                "doc_id": sampled_docs["doc_id"],
                "sample_no": sample_numbers,
                "token_ids": to_list_array(ids, offsets),
                "n_tokens": np.diff(offsets),
                "log_prob": np.array(log_probs),
                "log_inclusion": _log_inclusion_prob(
                    np.subtract(log_probs, thresholds)
                ),
                "round_trip": pc.equal(
                    vocabulary.decode(ids, offsets),
                    sampled_docs["text"].fill_null("").cast(pa.binary()),
                ),
            }
        )


def sample_segmentations(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    samples: int = 2,
    alpha: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Sample ``samples`` distinct segmentations of each full text, or all of them if fewer exist.

    A segmentation's probability is proportional to the product of its piece weights raised to ``alpha``. Sampling
    depends only on ``seed``, ``doc_id`` and the text, so task retries are deterministic.

    Returns ``doc_id``; ``sample_no``, 1-based in sampling order; ``token_ids`` and ``n_tokens``; ``log_prob``;
    ``log_inclusion``, the log inclusion probability, so that ``exp(log_prob - log_inclusion)`` is an unbiased
    importance weight; and ``round_trip``, whether the ids decode back to the text.

    A null or empty text has a single segmentation with no tokens. Rows are encoded independently, so duplicate rows
    and null ids are preserved. Other columns are ignored, and empty input yields empty output.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")
    seeded_df = select_text_columns(docs).withColumn(
        "seed", xxhash64("doc_id", lit(seed).cast("long"))
    )
    return seeded_df.mapInArrow(
        partial(_encode, vocabulary=vocabulary, samples=samples, alpha=alpha),
        _SAMPLES_SCHEMA,
    )


def decode_pieces(df: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Decode ``token_ids`` into the ``text`` column, preserving the other columns.

    Null, control and out-of-vocabulary ids are skipped, a null list decodes to null, and invalid UTF-8 bytes become
    replacement characters.
    """

    @arrow_udf("binary")
    def decode_token_ids(token_ids: pa.Array) -> pa.Array:
        ids, row_indices = from_list_array(token_ids)
        ids = ids.fill_null(-1).to_numpy()
        in_vocabulary = (ids >= 0) & (ids < len(vocabulary.spellings))
        decoded = vocabulary.decode(
            ids[in_vocabulary],
            np.searchsorted(row_indices[in_vocabulary], np.arange(len(token_ids) + 1)),
        )
        return pc.if_else(token_ids.is_valid(), decoded, None)

    return df.withColumn(
        "text", make_valid_utf8(decode_token_ids("token_ids").cast("string"))
    )
