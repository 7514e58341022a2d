"""Near-duplicate document grouping with SuperMinHash signatures, LSH banding, verification and union-find.

Buckets can be heavily skewed, with one holding a third of the corpus, so no step compares all pairs in a bucket:

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Every member is verified against its bucket's leader, the member with the largest total bucket size. This resolves
   a group of near-duplicates with about one comparison per document.
3. Buckets that still span several groups go through an exact prefix filter (Xiao et al., 2008). It skips pairs
   within a group, and pairs whose shared text, such as a licence, is too short to reach the threshold.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    min_by,
    row_number,
    struct,
)

from pitchlake.llm.arrays import slice_batches, to_list_array
from pitchlake.llm.components import connected_components, relabel
from pitchlake.llm.superminhash import (
    compute_band_keys,
    choose_rows_per_band,
    compute_shingle_sets,
    compute_signatures,
)
from pitchlake.llm.tables import (
    ScratchTables,
    deduplicate_by_key,
    store,
    select_text_columns,
)

_TILE_ROWS = 1_000
_SPANS_GROUPS_SQL = "min(group) != max(group) AS mixed"


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], width: int, band_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingles, offsets = compute_shingle_sets(batch["text"], width)
        band_keys = compute_band_keys(compute_signatures(shingles, offsets), band_rows)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    blake2b(shingles[start:stop], digest_size=16).digest()
                    for start, stop in pairwise(offsets)
                ],
                "buckets": to_list_array(
                    band_keys.ravel(), np.arange(len(batch) + 1) * band_keys.shape[1]
                ),
            }
        )


def _emit_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingles, offsets = compute_shingle_sets(batch["text"], width)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shingles": to_list_array(shingles.view(np.int64), offsets),
            }
        )


def _meets_jaccard_threshold(
    overlap: str, size: str, other_size: str, threshold: Fraction
) -> Column:
    """Build a predicate for Jaccard similarity >= ``threshold`` from overlap and set sizes, in integer arithmetic."""
    union_size = f"CAST({size} AS long) + {other_size} - {overlap}"
    return expr(
        f"{threshold.denominator}L * {overlap} >= {threshold.numerator}L * ({union_size})"
    )


def _find_exact_duplicates(sketches: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Map each duplicate (``node``) to the smallest document id with the same shingle set (``component``)."""
    by_digest = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("component"), count("*").alias("n")
    )
    duplicates = sketches.join(
        scratch.store(by_digest.filter("n > 1")), "digest"
    ).filter("doc_id != component")
    return scratch.store(duplicates.selectExpr("doc_id AS node", "component"))


def _find_bucket_members(sketches: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and the bucket's ``size`` for buckets with more than one member."""
    entries = sketches.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = scratch.store(
        entries.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    return scratch.store(entries.join(shared_buckets, "bucket"))


def _pair_with_leaders(members: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return the distinct pairs of bucket leader ``a`` and member ``b``.

    ``among_others`` is true if the pair comes from at least one bucket with more than two members.
    """
    scored = members.withColumn(
        "company", F.sum("size").over(Window.partitionBy("doc_id"))
    )
    leaders = scored.groupBy("bucket").agg(
        min_by("doc_id", struct(-col("company"), "doc_id")).alias("a")
    )
    pairs = (
        members.join(scratch.store(leaders), "bucket")
        .filter("a != doc_id")
        .groupBy("a", col("doc_id").alias("b"))
    )
    return scratch.store(pairs.agg((F.max("size") > 2).alias("among_others")))


def _verify(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction, scratch: ScratchTables
) -> DataFrame:
    joined = pairs.join(sets.toDF("b", "b_set"), "b").join(sets.toDF("a", "a_set"), "a")
    sizes = joined.selectExpr(
        "a",
        "b",
        "size(a_set) AS a_size",
        "size(b_set) AS b_size",
        "size(array_intersect(a_set, b_set)) AS overlap",
    )
    return (
        scratch.store(sizes)
        .filter(_meets_jaccard_threshold("overlap", "a_size", "b_size", threshold))
        .select("a", "b")
    )


def _find_unresolved_docs(
    leader_pairs: DataFrame, components: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return ``doc_id`` and ``group`` for each leader and its members, where together they span multiple groups."""
    members = (
        leader_pairs.filter("among_others")
        .selectExpr("a AS leader", "explode(array(a, b)) AS doc_id")
        .distinct()
    )
    labelled = scratch.store(
        relabel(members.withColumn("group", col("doc_id")), "group", components)
    )
    mixed_leaders = (
        labelled.groupBy("leader").agg(expr(_SPANS_GROUPS_SQL)).filter("mixed")
    )
    return scratch.store(
        labelled.join(scratch.store(mixed_leaders), "leader")
        .select("doc_id", "group")
        .distinct()
    )


def _build_prefix_index(
    sets: DataFrame, threshold: Fraction, scratch: ScratchTables
) -> DataFrame:
    """Index each document's prefix: the shingles, rarest first, that could be the first it shares with a match.

    ``rest`` is the number of shingles from that one onward. Shingles that occur in only one group are excluded.
    """
    shingles = sets.select(
        "doc_id",
        "group",
        F.size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        count("*").alias("n"), expr(_SPANS_GROUPS_SQL)
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("n"), "shingle")
    ranked = shingles.join(
        scratch.store(shingle_counts.filter("mixed")), "shingle"
    ).select(
        "shingle",
        "doc_id",
        "group",
        "size",
        row_number().over(frequency_window).alias("rest"),
    )
    prefixes = ranked.filter(
        _meets_jaccard_threshold("rest", "size", "rest", threshold)
    )
    return scratch.store(
        prefixes.withColumn(
            "can_be_smaller",
            _meets_jaccard_threshold("rest", "size", "size", threshold),
        )
    )


def _find_cross_group_pairs(
    prefixes: DataFrame, threshold: Fraction, scratch: ScratchTables
) -> DataFrame:
    """Find cross-group candidate pairs that share a prefix shingle and have enough shingles left to match.

    The smaller document of a pair is on the left side of the join. A shingle's largest group is never joined with
    itself, and both sides are salted into tiles to limit each task to ``_TILE_ROWS`` rows from either side.
    """
    counts = prefixes.groupBy("shingle", "group").agg(
        count("*").alias("n"), count_if("can_be_smaller").alias("k")
    )
    totals = counts.groupBy("shingle").agg(
        F.max(struct("n", "k", "group")).alias("main"),
        F.sum("n").alias("n"),
        F.sum("k").alias("k"),
    )
    entries = prefixes.join(
        scratch.store(totals.filter("n > main.n AND k > 0")), "shingle"
    )
    tile_counts = {
        "rows": expr(f"ceil(if(inside, main.k, k - main.k) / {_TILE_ROWS})"),
        "columns": expr(f"ceil(if(inside, n - main.n, n) / {_TILE_ROWS})"),
    }
    left = (
        entries.filter("can_be_smaller")
        .selectExpr("*", "group = main.group AS inside")
        .withColumns(tile_counts)
    )
    left = left.selectExpr(
        "*",
        "pmod(xxhash64(doc_id), rows) AS row",
        "explode(sequence(0L, columns - 1)) AS column",
    )
    right = entries.selectExpr(
        "*", "explode(array_distinct(array(false, group != main.group))) AS inside"
    )
    right = right.withColumns(tile_counts).filter("rows > 0")
    right = right.selectExpr(
        "*",
        "pmod(xxhash64(doc_id), columns) AS column",
        "explode(sequence(0L, rows - 1)) AS row",
    )
    joined = left.alias("x").join(
        right.alias("y"), ["shingle", "inside", "row", "column"]
    )
    return (
        joined.filter("x.group != y.group AND (x.size, x.doc_id) < (y.size, y.doc_id)")
        .filter(
            _meets_jaccard_threshold(
                "least(x.rest, y.rest)", "x.size", "y.size", threshold
            )
        )
        .selectExpr("x.doc_id AS a", "y.doc_id AS b")
        .distinct()
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group documents that are connected, directly or transitively, by a Jaccard similarity of at least ``threshold``.

    Shingles are a document's distinct sequences of ``shingle_words`` words, split on ASCII whitespace with A-Z
    lowercased; a shorter document is a single shingle. Every match is verified on the full shingle sets. Returns one
    row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept``
    (true for the document with that id).

    Null texts and texts without words never match, and long texts are not truncated. Rows with a null id are dropped,
    and rows that share an id are deduplicated, keeping the greatest text. Other columns are ignored, and empty input
    produces empty output.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and shingle_words be at least 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    texts = deduplicate_by_key(select_text_columns(docs), "doc_id", "text")
    with ScratchTables(docs.sparkSession) as scratch:
        sketches = scratch.store(
            texts.mapInArrow(
                partial(
                    _compute_sketches,
                    width=shingle_words,
                    band_rows=choose_rows_per_band(threshold),
                ),
                "doc_id long, n_shingles long, digest binary, buckets array<long>",
            )
        )
        non_empty = sketches.filter("n_shingles > 0")
        duplicates = _find_exact_duplicates(non_empty, scratch)
        members = _find_bucket_members(
            non_empty.join(duplicates, col("doc_id") == col("node"), "left_anti"),
            scratch,
        )
        leader_pairs = _pair_with_leaders(members, scratch)
        candidates = texts.join(
            scratch.store(
                leader_pairs.selectExpr("explode(array(a, b)) AS doc_id").distinct()
            ),
            "doc_id",
        )
        sets = scratch.store(
            candidates.mapInArrow(
                partial(_emit_shingles, width=shingle_words),
                "doc_id long, shingles array<long>",
            )
        )

        edges = _verify(leader_pairs, sets, min_jaccard, scratch)
        unresolved = _find_unresolved_docs(
            leader_pairs, connected_components(edges, scratch), scratch
        )
        prefixes = _build_prefix_index(
            sets.join(unresolved, "doc_id"), min_jaccard, scratch
        )
        edges = edges.union(
            _verify(
                _find_cross_group_pairs(prefixes, min_jaccard, scratch),
                sets,
                min_jaccard,
                scratch,
            )
        )

        groups = sketches.selectExpr("doc_id", "n_shingles", "doc_id AS component_id")
        for components in (duplicates, connected_components(edges, scratch)):
            groups = relabel(groups, "component_id", components)
        return store(groups.withColumn("kept", col("doc_id") == col("component_id")))
