"""Detect benchmark items in documents using MinHash containment search, implemented entirely in Spark SQL.

A document contains an item if at least ``threshold`` of the item's distinct shingles occur in it. Jaccard
similarity cannot detect this, since it is near zero for a short item and a long document, so the sketches are
asymmetric:

1. Items are partitioned by size, in powers of two. A partition's upper bound determines how many of an item's
   smallest shingle hashes form its sketch: more than a contained item can be missing, so there are no false
   negatives. Items shorter than a shingle get their own partitions, with narrower shingles.
2. A document's sketch is all its hashes up to the largest one in any partition, so it grows with the document.
3. A document that matches enough of an item's sketch is a candidate, and is verified against the shingle text.

Items are joined as materialized tables, which Spark broadcasts only if they are small. A fixed-size bitmap
prefilters the document hashes, so few of them are shuffled even for a large benchmark.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_sort,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    get,
    inline,
    least,
    lit,
    log2,
    lower,
    md5,
    size,
    split,
    struct,
    unhex,
    when,
    xxhash64,
)

from pitchlake.llm.tables import (
    ScratchTables,
    deduplicate_by_key,
    store,
    select_text_columns,
)

# Sketch hashes beyond the number a contained item can be missing. Each one reduces false-positive candidates.
_EXTRA_SKETCH_HASHES = 3
# Row and bit mask of a hash in the bitmap, which has at most 2 ** 20 rows of 64 bits.
_BITMAP_ROW = "shiftright(hash, 6) & 1048575"
_BITMAP_BIT = "shiftleft(1L, int(hash & 63))"


def _words(text_col: str) -> Column:
    return array_remove(split(lower(text_col), r"[^\p{L}\p{N}\p{M}]+"), "")


def _build_shingles(words_col: str, width: str) -> Column:
    starts = f"sequence(1, greatest(size({words_col}) - {width} + 1, 1))"
    return expr(
        f"transform({starts}, start -> array_join(slice({words_col}, start, {width}), ' '))"
    )


def _explode_shingle_hashes(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Explode the ``words`` column into one row per shingle of ``width`` words, with its ``hash``."""
    starts = texts.withColumn(
        "start", explode(expr("sequence(0, greatest(size(words) - width, 0))"))
    )
    tokens = (
        when(col("width") > offset, get("words", col("start") + offset))
        for offset in range(shingle_words)
    )
    return starts.withColumn("hash", xxhash64(*tokens)).drop("words", "start")


def _deduplicate_items(
    items: DataFrame, shingle_words: int, threshold: Column
) -> DataFrame:
    """Deduplicate items by normalized text, adding their shingles and the count required to match (``needs``)."""
    unique_items = items.dropDuplicates(["wording"]).withColumn(
        "width", least(size("words"), lit(shingle_words))
    )
    shingled = unique_items.select(
        "wording",
        "words",
        "width",
        array_distinct(_build_shingles("words", "width")).alias("set"),
    )
    return shingled.withColumns(
        {"size": size("set"), "needs": ceil(size("set") * threshold)}
    )


def _build_sketches(
    unique_items: DataFrame, shingle_words: int, threshold: Column
) -> DataFrame:
    """Return each item's smallest hashes and how many of them a containing document must have (``least_hits``)."""
    grouped = _explode_shingle_hashes(unique_items.drop("set"), shingle_words).groupBy(
        "wording", "width", "size", "needs"
    )
    partition_size = F.pow(2, ceil(log2("size"))).cast("long")
    sketch_size = least(
        "size", floor(partition_size * (1 - threshold)) + _EXTRA_SKETCH_HASHES
    ).cast("int")
    return grouped.agg(array_sort(collect_set("hash")).alias("hashes")).select(
        "wording",
        "width",
        (sketch_size - (col("size") - col("needs"))).alias("least_hits"),
        explode(F.slice("hashes", 1, sketch_size)).alias("hash"),
    )


def _find_candidates(
    texts: DataFrame, sketches: DataFrame, shingle_words: int
) -> DataFrame:
    # Safe to collect: one row per shingle width, so at most shingle_words rows.
    max_hashes = sketches.groupBy("width").agg(F.max("hash")).collect()
    widths = array(
        *(
            struct(lit(width), lit(max_hash).cast("long"))
            for width, max_hash in max_hashes
        )
    )
    tokenized = texts.select("doc_id", _words("text").alias("words"))
    hashed = _explode_shingle_hashes(
        tokenized.select(
            "*", inline(widths.cast("array<struct<width: int, ceiling: long>>"))
        ),
        shingle_words,
    )
    bitmap = sketches.groupBy(expr(_BITMAP_ROW).alias("row")).agg(
        expr(f"bit_or({_BITMAP_BIT}) AS bits")
    )
    is_set = expr(f"row = {_BITMAP_ROW} AND bits & {_BITMAP_BIT} != 0")
    prefiltered = hashed.filter("hash <= ceiling").join(
        broadcast(bitmap), is_set, "left_semi"
    )
    hits = prefiltered.select("doc_id", "hash").join(sketches, "hash")
    hit_counts = hits.groupBy("doc_id", "wording", "least_hits").agg(
        count_distinct("hash").alias("hits")
    )
    return hit_counts.filter("hits >= least_hits").select("doc_id", "wording")


def _verify(
    texts: DataFrame, candidates: DataFrame, unique_items: DataFrame
) -> DataFrame:
    """Keep candidates with enough shared shingles. Each document is shingled once per width, not per candidate."""
    item_shingles = candidates.join(unique_items, "wording").select(
        "doc_id", "wording", "width", "size", "needs", explode("set").alias("shingle")
    )
    per_document = item_shingles.groupBy("doc_id", "width").agg(
        collect_set("shingle").alias("sought")
    )
    candidate_docs = texts.join(candidates, "doc_id", "left_semi").join(
        per_document, "doc_id"
    )
    doc_shingles = candidate_docs.withColumn("words", _words("text")).select(
        "doc_id",
        explode(array_intersect(_build_shingles("words", "width"), "sought")).alias(
            "shingle"
        ),
    )
    shared_shingles = item_shingles.join(
        doc_shingles, ["doc_id", "shingle"], "left_semi"
    )
    shared_counts = shared_shingles.groupBy("doc_id", "wording", "size", "needs").agg(
        count("*").alias("shared")
    )
    return shared_counts.filter("shared >= needs")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Find each pair of a document and a ``benchmark`` item (``item_id``, ``text``) that it contains.

    Text is tokenized into lowercase runs of letters and digits, so matching ignores case and punctuation. An item
    shorter than a shingle must occur in full. Returns ``doc_id``, ``item_id``, ``item_shingles``,
    ``shared_shingles`` and their ratio ``containment``, which is at least ``threshold``.

    Null texts and texts without words match nothing, and long texts are not truncated. Duplicate items count once,
    and an item without an id is reported with a null id. Documents with a null id are dropped, and duplicate ids
    are deduplicated by keeping the greatest text. Other columns are ignored; empty input returns no rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and shingle_words be at least 1"
        )
    decimal_threshold = lit(Decimal(str(threshold)))
    texts = deduplicate_by_key(select_text_columns(docs), "doc_id", "text")
    items = benchmark.select("item_id", _words("text").alias("words")).filter(
        "size(words) > 0"
    )
    items = items.withColumn("wording", unhex(md5(array_join("words", " "))))
    with ScratchTables(docs.sparkSession) as scratch:
        unique_items = scratch.store(
            _deduplicate_items(items, shingle_words, decimal_threshold)
        )
        sketches = scratch.store(
            _build_sketches(unique_items, shingle_words, decimal_threshold)
        )
        candidates = scratch.store(_find_candidates(texts, sketches, shingle_words))
        matches = scratch.store(_verify(texts, candidates, unique_items))
        item_matches = matches.join(
            scratch.store(items.select("wording", "item_id").distinct()), "wording"
        )
        metrics = (
            "bigint(size) AS item_shingles",
            "shared AS shared_shingles",
            "shared / size AS containment",
        )
        return store(item_matches.selectExpr("doc_id", "item_id", *metrics))
