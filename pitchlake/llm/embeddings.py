"""Exact near-duplicate search over embeddings using dual-tree traversal of cover trees.

The top level of the cover is global: well-separated centres chosen from a sample. Each distinct vector is assigned
to the cell of its nearest centre, and each cell is hash-partitioned into bounded-size blocks with one tree each.
Consecutive blocks form a bounded-size panel, and a task processes a tile: the trees of one panel against those of
another. A tree is therefore shuffled once per panel rather than once per block it is compared with, and only to
panels that the cells' covering radii do not rule out.

Sampling affects only performance; the result is exact. Pruning depends on the data. Tight clusters have no
per-pair cost, but no exact bound can prune vectors spread uniformly over many dimensions, where the work is
quadratic in the row count and runs as matrix multiplications.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, least, pmod, size, xxhash64

from pitchlake.llm.arrays import (
    count_range_coverage,
    sizes_to_parent_indices,
    concat_ranges,
)
from pitchlake.llm.components import connected_components, relabel, union_find
from pitchlake.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    DualTreeTraversal,
    chord_distance,
    normalize_vectors,
)
from pitchlake.llm.tables import ScratchTables, deduplicate_by_key, store
from pitchlake.session import get_full_parallelism

BLOCK_ROWS = 4_096

# Maximum number of top-level centres; beyond this, more rows add more blocks per cell.
_MAX_CELLS = 1_024
_SAMPLES_PER_CELL = 16
# Vector elements per panel, about 32 MB as float32. A task holds two panels in memory.
_PANEL_VALUES = 2**23
_BLOCK_KEY = ["length", "cell", "block"]


def _to_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _project_vectors(column: pa.Array, width: int) -> np.ndarray:
    """Normalize vectors and truncate or zero-pad to ``width``. Neither increases a distance, so bounds still hold."""
    lengths = column.value_lengths().to_numpy()
    points = np.zeros((len(column), width))
    for length in np.unique(lengths):
        points[lengths == length, :length] = normalize_vectors(
            _to_matrix(column.filter(lengths == length))
        )[:, :width]
    return points


def _choose_centres(vectors: DataFrame, block_rows: int) -> np.ndarray:
    """Choose cell centres by farthest-first traversal of a sample of the vectors."""
    num_cells = min(_MAX_CELLS, math.ceil(vectors.count() / (2 * block_rows)))
    if not num_cells:
        return np.zeros((1, 1))
    sample = (
        vectors.orderBy(xxhash64("vec_id"))
        .limit(_SAMPLES_PER_CELL * num_cells)
        .toArrow()["embedding"]
    )
    points = _project_vectors(sample.combine_chunks(), max(map(len, sample)))
    centres = []
    distances = np.full(len(points), np.inf)
    for _ in range(num_cells):
        centres.append(points[distances.argmax()])
        distances = np.minimum(distances, np.linalg.norm(points - centres[-1], axis=1))
    return np.array(centres)


def _assign_cells(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = _project_vectors(batch["embedding"], centres.shape[1])
        cells = (points @ centres.T).argmax(axis=1)
        distances = np.linalg.norm(points - centres[cells], axis=1)
        yield batch.append_column("cell", pa.array(cells)).append_column(
            "distance", pa.array(distances)
        )


def _build_tree(block: pa.Table, threshold: float) -> pa.Table:
    tree = CoverTree.build(
        block["vec_id"].to_numpy(),
        block["copies"].to_numpy(),
        _to_matrix(block["embedding"].combine_chunks()),
        scale=max(float(chord_distance(threshold)), DISTANCE_TOLERANCE),
    )
    return (
        block.select(_BLOCK_KEY)
        .slice(0, 1)
        .append_column("tree", pa.array([tree.to_bytes()]))
    )


def _plan_panels(cells: DataFrame, block_rows: int, num_partitions: int) -> DataFrame:
    """Add the index of each cell's ``first`` block and the panel ``width`` in blocks.

    Panels are as wide as memory allows while still leaving a tile for every partition.
    """
    length_window = Window.partitionBy("length")
    first_block = F.sum("blocks").over(length_window.orderBy("cell")) - col("blocks")
    memory_limit = _PANEL_VALUES / block_rows / col("length")
    parallelism_limit = F.sum("blocks").over(length_window) / math.sqrt(
        2 * num_partitions
    )
    return cells.withColumns(
        {"first": first_block, "width": ceil(least(memory_limit, parallelism_limit))}
    )


def _find_candidate_cell_pairs(
    cells: DataFrame, centres: np.ndarray, threshold: float
) -> DataFrame:
    """Return the cell pairs (``own``, ``other``), including self-pairs, that cannot be pruned by their radii."""
    a_indices, b_indices = np.triu_indices(len(centres))
    distances = np.concatenate(
        [
            np.linalg.norm(centres[row:] - centre, axis=1)
            for row, centre in enumerate(centres)
        ]
    )
    centre_pairs = cells.sparkSession.createDataFrame(
        pa.table({"a": a_indices, "b": b_indices, "gap": distances})
    )
    a_cells, b_cells = (
        cells.selectExpr("length", f"cell AS {side}", f"struct(*) AS {side}_cell")
        for side in "ab"
    )
    cell_pairs = centre_pairs.join(a_cells, "a").join(b_cells, ["length", "b"])
    cell_pairs = cell_pairs.filter(
        expr("gap - a_cell.radius - b_cell.radius")
        <= float(chord_distance(threshold)) + DISTANCE_TOLERANCE
    )
    return cell_pairs.selectExpr(
        "stack(2, a_cell, b_cell, b_cell, a_cell) AS (own, other)"
    )


def _route_blocks_to_tiles(cell_pairs: DataFrame) -> DataFrame:
    """Map each block to every ``tile`` that needs it, with its ``side``: -1 or 1, or 0 for a panel self-join."""
    panels = "sequence(other.first div other.width, (other.first + other.blocks - 1) div other.width)"
    partners = cell_pairs.selectExpr(
        "own.*", f"explode({panels}) AS partner"
    ).distinct()
    blocks = partners.withColumn("block", expr("explode(sequence(0L, blocks - 1))"))
    return blocks.withColumn("panel", expr("(first + block) div width")).selectExpr(
        *_BLOCK_KEY,
        "struct(length, least(panel, partner) AS low, greatest(panel, partner) AS high) AS tile",
        "int(sign(panel - partner)) AS side",
    )


def _iter_traversals(
    tile: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[DualTreeTraversal]:
    """Yield a traversal for each pair of trees in a tile, deserializing only two trees at a time."""
    trees_by_side: dict[int, list[bytes]] = {-1: [], 0: [], 1: []}
    for batch in tile:
        for side, tree in zip(batch["side"].to_pylist(), batch["tree"].to_pylist()):
            trees_by_side[side].append(tree)
    for a, b in chain(
        product(trees_by_side[-1], trees_by_side[1]),
        combinations_with_replacement(trees_by_side[0], 2),
    ):
        left = CoverTree.from_bytes(a)
        yield DualTreeTraversal(
            left, left if a is b else CoverTree.from_bytes(b), threshold
        )


def _traverse_blocks(
    vectors: DataFrame,
    emit_rows: Callable[[DualTreeTraversal], Iterator[pa.RecordBatch]],
    schema: str,
    threshold: float,
    block_rows: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Apply ``emit_rows`` to the traversal of each candidate block pair, including each block with itself."""
    num_partitions = get_full_parallelism(vectors.sparkSession)
    centres = _choose_centres(vectors, block_rows)
    assigned = scratch.store(
        vectors.mapInArrow(
            partial(_assign_cells, centres=centres),
            "embedding array<double>, vec_id long, copies long, cell long, distance double",
        )
    ).withColumn("length", size("embedding"))
    cells = scratch.store(
        assigned.groupBy("length", "cell").agg(
            F.max("distance").alias("radius"),
            ceil(count("*") / block_rows).alias("blocks"),
        )
    )
    blocks = assigned.join(cells, ["length", "cell"]).withColumn(
        "block", pmod(xxhash64("vec_id"), "blocks")
    )
    trees = (
        blocks.repartition(num_partitions, *_BLOCK_KEY)
        .groupBy(*_BLOCK_KEY)
        .applyInArrow(
            lambda block: _build_tree(block, threshold),
            "length int, cell long, block long, tree binary",
        )
    )

    def traverse(tile: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for traversal in _iter_traversals(tile, threshold):
            yield from emit_rows(traversal)

    routes = scratch.store(
        _route_blocks_to_tiles(
            _find_candidate_cell_pairs(
                _plan_panels(cells, block_rows, num_partitions), centres, threshold
            )
        )
    )
    routed_trees = trees.join(routes, _BLOCK_KEY).select("tile", "side", "tree")
    return (
        routed_trees.repartition(num_partitions, "tile")
        .groupBy("tile")
        .applyInArrow(traverse, schema)
    )


def _summarize_edges(traversal: DualTreeTraversal) -> Iterator[pa.RecordBatch]:
    """Yield each matched point ``a``, its component representative ``b`` and its weighted degree, counting itself."""
    left, right = traversal.left, traversal.right
    right_offset = 0 if left is right else len(left.ids)
    ids = np.concatenate([left.ids[:right_offset], right.ids])
    degrees = np.zeros(len(ids))
    labels = np.arange(len(ids))
    connected_to_next = np.zeros(len(ids), bool)
    for a, b in traversal:
        starts = np.concatenate([left.starts[a], right.starts[b] + right_offset])
        stops = np.concatenate([left.stops[a], right.stops[b] + right_offset])
        degrees += count_range_coverage(
            starts,
            stops,
            len(ids),
            np.concatenate([right.node_weights[b], left.node_weights[a]]),
        )
        connected_to_next |= count_range_coverage(starts, stops - 1, len(ids)) > 0
        labels = union_find(len(ids), *labels[starts].reshape(2, -1))[labels]
    connected_indices = np.flatnonzero(connected_to_next)
    labels = union_find(
        len(ids), labels[connected_indices], labels[connected_indices + 1]
    )[labels]
    # Traversing a tree against itself counts every pair in both directions.
    degrees = degrees.astype(np.int64) // (2 if left is right else 1)
    yield pa.record_batch({"a": ids, "b": ids[labels], "partners": degrees}).filter(
        degrees > 0
    )


def _emit_edges(traversal: DualTreeTraversal) -> Iterator[pa.RecordBatch]:
    left, right = traversal.left, traversal.right
    for a, b in traversal:
        widths = right.stops[b] - right.starts[b]
        sizes = (left.stops[a] - left.starts[a]) * widths
        pair = sizes_to_parent_indices(sizes)
        row, column = np.divmod(concat_ranges(0, sizes), widths[pair])
        x = left.ids[left.starts[a][pair] + row]
        y = right.ids[right.starts[b][pair] + column]
        yield pa.record_batch({"a": np.minimum(x, y), "b": np.maximum(x, y)}).filter(
            (x < y) | (left is not right)
        )


def _prepare_embeddings(embeddings: DataFrame, threshold: float) -> DataFrame:
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must lie in [-1, 1]")
    df = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    return deduplicate_by_key(df, "vec_id", "embedding")


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Return each distinct finite, non-zero ``embedding`` with its smallest ``vec_id`` and number of ``copies``."""
    valid = df.filter(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    return valid.groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), count("*").alias("copies")
    )


def find_similar_pairs(
    embeddings: DataFrame, threshold: float = 0.9, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` of distinct vectors whose cosine similarity is at least ``threshold``.

    Identical vectors are represented by their smallest id. Invalid and duplicate rows are handled as in
    ``group_similar_vectors``, which is the better choice for large clusters because it never enumerates their pairs.
    """
    with ScratchTables(embeddings.sparkSession) as scratch:
        vectors = scratch.store(
            _deduplicate_vectors(_prepare_embeddings(embeddings, threshold))
        )
        return store(
            _traverse_blocks(
                vectors, _emit_edges, "a long, b long", threshold, block_rows, scratch
            )
        )


def group_similar_vectors(
    embeddings: DataFrame, threshold: float = 0.9, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``) by linking those whose cosine similarity is at least ``threshold``.

    Returns one row per vector: ``vec_id``; ``n_links``, its number of direct neighbours; ``component_id``, the
    smallest id in its connected component; and ``kept``, true for the vector with that id. Similarity is computed
    in double precision, and ``block_rows`` does not affect the result.

    Vectors that are null, empty or zero, or have a null or non-finite element, match nothing, and vectors of
    different lengths never match. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping
    the greatest vector. Other columns are ignored; empty input returns no rows.
    """
    prepared = _prepare_embeddings(embeddings, threshold)
    with ScratchTables(embeddings.sparkSession) as scratch:
        vectors = scratch.store(_deduplicate_vectors(prepared))
        edges = scratch.store(
            _traverse_blocks(
                vectors,
                _summarize_edges,
                "a long, b long, partners long",
                threshold,
                block_rows,
                scratch,
            )
        )
        degrees = scratch.store(
            edges.groupBy("a").agg((F.sum("partners") - 1).alias("n_links"))
        )
        canonical_ids = scratch.store(
            vectors.filter("copies > 1").selectExpr("embedding", "vec_id AS original")
        )
        id_mapping = prepared.join(canonical_ids, "embedding", "left").selectExpr(
            "vec_id", "coalesce(original, vec_id) AS a"
        )
        with_degrees = id_mapping.join(degrees, "a", "left").selectExpr(
            "vec_id", "coalesce(n_links, 0) AS n_links", "a AS component_id"
        )
        components = connected_components(
            edges.filter("a != b").select("a", "b"), scratch
        )
        groups = relabel(with_degrees, "component_id", components)
        return store(groups.withColumn("kept", col("vec_id") == col("component_id")))
