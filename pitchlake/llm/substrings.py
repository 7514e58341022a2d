"""Exact substring deduplication: remove passages that occur earlier in the corpus, using one FM-index per shard.

Querying every shard with every document would be quadratic, so text is partitioned by content:

1. The *anchor* of a window of words is its minimizer, the n-gram with the smallest hash, so identical windows have
   identical anchors. Consecutive windows that share an anchor form a *fragment*.
2. A fragment whose anchor is unique in the corpus cannot have a match and is dropped before the shuffle.
3. The remaining fragments are shuffled into shards by anchor. Each shard indexes its text, queries the index with
   its fragments, and emits an interval wherever the matching statistics reach the window length.
4. Hot anchors are salted across multiple shards to limit skew. Windows with no earlier match in their shard go
   through a second pass, partitioned by the hash of the full window. In both passes, group size is bounded by the
   larger of ``salt_threshold`` and the square root of the anchor's count.

Hashes are used only for partitioning. Every reported match is verified against the actual words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct

from pitchlake.llm.arrays import (
    sizes_to_offsets,
    count_range_coverage,
    from_list_array,
    sizes_to_parent_indices,
    concat_ranges,
    slice_batches,
    to_binary_array,
    to_list_array,
)
from pitchlake.llm.fm_index import UNLABELLED, FMIndex
from pitchlake.llm.tables import (
    ScratchTables,
    deduplicate_by_key,
    store,
    select_text_columns,
)
from pitchlake.llm.words import Words, hash_ngrams, split_words
from pitchlake.session import get_full_parallelism

_ANCHOR_WORDS = 7
_SHARD_WORDS = 400_000
_FRAGMENT_SCHEMA = "anchor long, doc_id long, start int, text binary"


def _compute_fragments(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor hash, document index, first word index and window count of each fragment in a batch."""
    ngram_size = min(_ANCHOR_WORDS, window)
    ngram_hashes = hash_ngrams(words.hashes(), ngram_size)
    # Pack each n-gram's position into the low 32 bits, so the sliding minimum also gives the argmin.
    min_keys = ngram_hashes << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    span = 1
    while (step := min(span, window - ngram_size + 1 - span)) > 0:
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span = span + step
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
    )
    anchor_positions = (min_keys[window_starts] & 0xFFFFFFFF).view(np.int64)
    first_windows = np.flatnonzero(np.diff(anchor_positions, prepend=-1) != 0)
    fragment_starts = window_starts[first_windows]
    doc_indices = np.searchsorted(words.bounds, fragment_starts, "right") - 1
    return (
        ngram_hashes[anchor_positions[first_windows]].view(np.int64),
        doc_indices,
        fragment_starts,
        np.diff(first_windows, append=len(window_starts)),
    )


def _emit_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches):
        words = split_words(docs["text"])
        anchors, doc_indices, fragment_starts, _ = _compute_fragments(words, window)
        starts = (fragment_starts - words.bounds[doc_indices]).astype(np.int32)
        yield pa.record_batch(
            {
                "anchor": anchors,
                "doc_id": docs["doc_id"].take(doc_indices),
                "start": starts,
            }
        )


def _extract_fragments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's fragments, skipping those with a unique anchor, whose starts are listed in ``lone``."""
    for docs in slice_batches(batches, size=2**19):
        words = split_words(docs["text"])
        anchors, doc_indices, fragment_starts, window_counts = _compute_fragments(
            words, window
        )
        singleton_starts, singleton_doc_indices = from_list_array(docs["lone"])
        is_candidate = np.ones(len(fragment_starts), bool)
        is_candidate[
            np.searchsorted(
                fragment_starts,
                words.bounds[singleton_doc_indices] + singleton_starts.to_numpy(),
            )
        ] = False
        # Emit in chunks: a run of one repeated word yields a fragment per window, many times the size of the input.
        for chunk in np.array_split(
            np.flatnonzero(is_candidate),
            1 + is_candidate.sum() * window // _SHARD_WORDS,
        ):
            yield pa.record_batch(
                {
                    "anchor": anchors[chunk],
                    "doc_id": docs["doc_id"].take(doc_indices[chunk]),
                    "start": (
                        fragment_starts[chunk] - words.bounds[doc_indices[chunk]]
                    ).astype(np.int32),
                    "text": words.excerpts(
                        fragment_starts[chunk], window_counts[chunk] + window - 1
                    ),
                }
            )


def _regroup_into_shards(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``route`` into tables of about ``target_rows`` rows, never splitting a route."""
    buffered_batches: list[pa.RecordBatch] = []
    for batch in batches:
        buffered_batches.append(batch)
        table = pa.Table.from_batches(buffered_batches)
        routes = table["route"].to_numpy()
        if (last_route_start := np.searchsorted(routes, routes[-1])) >= target_rows:
            yield table.slice(0, last_route_start)
            buffered_batches = table.slice(last_route_start).to_batches()
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def _find_repeated_windows(
    texts: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Given fragments in corpus order, return a mask of windows seen earlier and each fragment's window count."""
    encoded = texts.dictionary_encode()
    dictionary_indices = encoded.indices.to_numpy()
    words = split_words(encoded.dictionary)
    symbols = words.vocabulary()[1] + 1
    sizes = words.counts[dictionary_indices]
    offsets = sizes_to_offsets(sizes)
    window_counts = sizes - window + 1
    query_symbols = symbols[concat_ranges(words.bounds[dictionary_indices], sizes)]
    window_starts = concat_ranges(offsets[:-1], window_counts)
    labels = np.full(len(query_symbols), UNLABELLED, np.int32)
    labels[window_starts] = np.arange(len(window_starts))

    # Index only the first occurrence of identical fragments, but query with all of them.
    is_indexed = np.diff(np.maximum.accumulate(dictionary_indices), prepend=-1) > 0
    index = FMIndex(
        np.insert(symbols, words.bounds[1:], 0),
        np.insert(labels[np.repeat(is_indexed, sizes)], words.bounds[1:], UNLABELLED),
        depth=sizes.max(),
    )

    # One backward search from a fragment's end resolves every window inside its match; search the rest individually.
    fragment_indices = sizes_to_parent_indices(window_counts)
    suffix_match_lengths = index.matching_statistics(
        query_symbols, labels, offsets[1:], sizes, is_indexed, window
    )
    is_repeated = (
        window_starts >= (offsets[1:] - suffix_match_lengths)[fragment_indices]
    )
    unresolved = np.flatnonzero(~is_repeated)
    match_lengths = index.matching_statistics(
        query_symbols,
        labels,
        window_starts[unresolved] + window,
        np.full(len(unresolved), window),
        is_indexed[fragment_indices[unresolved]],
        window,
    )
    is_repeated[unresolved] = match_lengths >= window
    return is_repeated, window_counts


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield repeated intervals (null ``text``) and the unmatched windows of salted fragments (non-null ``text``)."""
    for shard in _regroup_into_shards(batches, max(1, _SHARD_WORDS // (2 * window))):
        shard = (
            shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            .combine_chunks()
            .to_batches()[0]
        )
        is_repeated, window_counts = _find_repeated_windows(shard["text"], window)
        fragment_indices = sizes_to_parent_indices(window_counts)
        offsets = concat_ranges(0, window_counts)
        doc_ids = shard["doc_id"].to_numpy()[fragment_indices]
        starts = (shard["start"].to_numpy()[fragment_indices] + offsets).astype("i4")

        run_continues = np.append(
            is_repeated[1:] & is_repeated[:-1] & (offsets[1:] > 0), False
        )
        is_run_start = is_repeated & ~np.roll(run_continues, 1)
        is_run_end = is_repeated & ~run_continues
        yield pa.record_batch(
            {
                "anchor": pa.nulls(is_run_start.sum(), pa.int64()),
                "doc_id": doc_ids[is_run_start],
                "start": starts[is_run_start],
                "text": pa.nulls(is_run_start.sum(), pa.binary()),
                "stop": starts[is_run_end] + window,
            }
        )

        is_unresolved = (
            ~is_repeated
            & shard["salted"].to_numpy(zero_copy_only=False)[fragment_indices]
        )
        unresolved_fragments, inverse_indices = np.unique(
            fragment_indices[is_unresolved], return_inverse=True
        )
        words = split_words(shard["text"].take(unresolved_fragments))
        window_starts = words.bounds[inverse_indices] + offsets[is_unresolved]
        yield pa.record_batch(
            {
                "anchor": hash_ngrams(words.hashes(), window)[window_starts].view(
                    np.int64
                ),
                "doc_id": doc_ids[is_unresolved],
                "start": starts[is_unresolved],
                "text": words.excerpts(window_starts, window),
                "stop": starts[is_unresolved] + window,
            }
        )


def _search_routed_fragments(routed_df: DataFrame, window: int) -> DataFrame:
    partitioned_df = routed_df.repartition(
        get_full_parallelism(routed_df.sparkSession), "route"
    ).sortWithinPartitions("route")
    return partitioned_df.mapInArrow(
        partial(_search_shards, window=window), f"{_FRAGMENT_SCHEMA}, stop int"
    )


def _route_fragments(
    texts_df: DataFrame, window: int, salt_threshold: int, scratch: ScratchTables
) -> DataFrame:
    """Return the fragments whose anchor occurs more than once, each with its partition key ``route``."""
    anchors_df = texts_df.mapInArrow(
        partial(_emit_anchors, window=window), "anchor long, doc_id long, start int"
    )
    anchor_counts_df = anchors_df.groupBy("anchor").agg(
        count("*").alias("n"),
        F.min("doc_id").alias("doc_id"),
        F.min("start").alias("start"),
    )
    # Collecting the anchors that occur once, rather than those that repeat, avoids a skewed join on hot keys.
    singleton_or_hot_df = scratch.store(
        anchor_counts_df.filter(f"n = 1 OR n > {salt_threshold}").selectExpr(
            "n", "if(n > 1, anchor, NULL) AS anchor", "doc_id", "start"
        )
    )
    singletons_df = (
        singleton_or_hot_df.filter("n = 1")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("start").alias("lone"))
    )
    hot_anchors_df = scratch.store(
        singleton_or_hot_df.filter("n > 1").selectExpr(
            "anchor", f"ceil(least(n / {salt_threshold}, sqrt(n))) AS salts"
        )
    )
    fragments_df = texts_df.join(singletons_df, "doc_id", "left").mapInArrow(
        partial(_extract_fragments, window=window), _FRAGMENT_SCHEMA
    )
    return fragments_df.join(hot_anchors_df, "anchor", "left").selectExpr(
        "xxhash64(anchor, pmod(xxhash64(doc_id, start), salts)) AS route",
        "salts IS NOT NULL AS salted",
        "doc_id",
        "start",
        "text",
    )


def _find_repeated_intervals(
    texts_df: DataFrame, window: int, salt_threshold: int
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``stop`` of the word ranges that repeat earlier text. Ranges may overlap."""
    with ScratchTables(texts_df.sparkSession) as scratch:
        first_pass_df = scratch.store(
            _search_routed_fragments(
                _route_fragments(texts_df, window, salt_threshold, scratch), window
            )
        )
        unresolved_df = first_pass_df.filter("text IS NOT NULL")
        routed_df = unresolved_df.selectExpr(
            "anchor AS route", "false AS salted", "doc_id", "start", "text"
        )
        intervals_df = first_pass_df.filter("text IS NULL").unionByName(
            _search_routed_fragments(routed_df, window)
        )
        return store(intervals_df.select("doc_id", "start", "stop"))


def _remove_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches):
        words = split_words(docs["text"])
        intervals, doc_indices = from_list_array(docs["intervals"])
        starts, stops = (
            words.bounds[doc_indices] + intervals.field(field_name).to_numpy()
            for field_name in ("start", "stop")
        )
        # Leave a one-position gap after each document so that spans in adjacent documents do not merge.
        is_covered = (
            count_range_coverage(
                starts + doc_indices, stops + doc_indices, len(words.starts) + len(docs)
            )
            > 0
        )
        starts, stops = (
            np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
        )
        doc_indices = (
            np.searchsorted(words.bounds + np.arange(len(docs) + 1), starts, "right")
            - 1
        )
        starts, stops = starts - doc_indices, stops - doc_indices

        # Remove each span together with its trailing whitespace.
        byte_starts = words.starts[starts]
        byte_stops = np.minimum(
            np.append(words.starts, len(words.data))[stops],
            words.text_bounds[doc_indices + 1],
        )
        remaining_bytes = np.concatenate(
            np.split(words.data, np.column_stack([byte_starts, byte_stops]).ravel())[
                ::2
            ]
        )
        span_offsets = np.searchsorted(doc_indices, np.arange(len(docs) + 1))
        cleaned_texts = to_binary_array(
            remaining_bytes,
            words.text_bounds
            - sizes_to_offsets(byte_stops - byte_starts)[span_offsets],
        )
        spans = pa.StructArray.from_arrays(
            [positions - words.bounds[doc_indices] for positions in (starts, stops)],
            ["start", "stop"],
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "text": pc.if_else(docs["text"].is_valid(), cleaned_texts, None).view(
                    pa.string()
                ),
                "n_words": words.counts,
                "n_removed": np.diff(sizes_to_offsets(stops - starts)[span_offsets]),
                "spans": to_list_array(spans, span_offsets),
                "carried": docs["carried"],
            }
        )


def remove_repeats(
    docs: DataFrame, window: int = 20, salt_threshold: int = 512
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. "Earlier" means in a document with a smaller
    ``doc_id`` or at an earlier position in the same document; matching is done on the original input. Anchors that
    occur more than ``salt_threshold`` times are salted, which does not affect the result.

    Returns one row per document: ``doc_id``; ``text``, the remaining text with its original whitespace; ``n_words``
    before removal; ``n_removed``; ``spans``, the removed word ranges, 0-based with exclusive ``stop``; and
    ``carried``, a struct of all input columns except ``text``, whatever their names.

    Null, empty and short texts are returned unchanged, and long texts are searched in full. Rows with a null id are
    dropped, duplicate ids are deduplicated by keeping the greatest text, and empty input yields empty output.
    """
    if window < 1 or salt_threshold < 1:
        raise ValueError("window and crowd must be at least 1")
    docs = deduplicate_by_key(docs, "doc_id", "text")
    intervals_by_doc = (
        _find_repeated_intervals(select_text_columns(docs), window, salt_threshold)
        .repartition("doc_id")
        .groupBy("doc_id")
    )
    input_df = docs.select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        struct("*").dropFields("text").alias("carried"),
    )
    output_schema_df = input_df.selectExpr(
        "doc_id",
        "text",
        "0L AS n_words",
        "0L AS n_removed",
        "CAST(NULL AS array<struct<start: long, stop: long>>) AS spans",
        "carried",
    )
    joined_df = input_df.join(
        intervals_by_doc.agg(collect_list(struct("start", "stop")).alias("intervals")),
        "doc_id",
        "left",
    )
    return joined_df.mapInArrow(_remove_intervals, output_schema_df.schema)
