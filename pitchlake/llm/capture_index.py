"""A two-level index from URLs to their capture records, modelled on the ZipNum index used by web archives.

Captures are sorted by a reversed-host key, so a site and its subdomains are contiguous. Each key range becomes a
*shard*: a file of independently compressed blocks of CDXJ lines, plus a sparse index with one line per block.
A lookup binary-searches the sparse index, reads only the matching blocks, and binary-searches those.
"""

import gzip
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    inline,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    sort_array,
    split,
    struct,
    to_json,
)

from pitchlake.llm.files import Folder, RangeReader, resolve_folder
from pitchlake.llm.tables import store
from pitchlake.session import get_full_parallelism

BLOCK_LINES = 1_000

# Skips the optional scheme and userinfo, then captures the host, port, path and query.
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
_WHITESPACE_CHARS = "\t\n\r "
_SHARD_MANIFEST = "shards.parquet"


class _KeyRange(NamedTuple):
    """The first and last key of a shard, or of the block at ``offset`` within it."""

    first: bytes
    last: bytes
    shard: str
    offset: int = 0
    length: int = 0


def escape_url(url: Column) -> Column:
    """Percent-encode whitespace so the URL is safe in header and index lines. Null becomes an empty string."""
    url = make_valid_utf8(coalesce(url, lit("")))
    for char in _WHITESPACE_CHARS:
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    return url


def url_key(url: Column) -> Column:
    """The sort key of a URL: ``https://www.Example.org:443/a?y=1&x=2#top`` becomes ``org,example)/a?x=2&y=1``."""
    host, port, path, query = (
        regexp_extract(lower(escape_url(url)), _URL_PATTERN, group)
        for group in range(1, 5)
    )
    return concat(
        array_join(
            reverse(split(regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")), ","
        ),
        regexp_replace(port, "^:(80|443)?$", ""),
        regexp_replace(path, "^/?", ")/"),
        regexp_replace(array_join(sort_array(split(query, "&")), "&"), "^(?=.)", "?"),
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: Folder, block_lines: int
) -> Iterator[pa.RecordBatch]:
    lines = (line for batch in batches for line in batch["line"].to_pylist())
    if not (block := list(islice(lines, block_lines))):
        return
    shard = f"shard-{uuid.uuid4().hex}"
    block_index = []
    with folder.create(f"{shard}.cdxj.gz") as file:
        while block:
            data = gzip.compress(b"\n".join(block) + b"\n", compresslevel=6, mtime=0)
            block_index.append(
                (_parse_key(block[0]), _parse_key(block[-1]), file.tell(), len(data))
            )
            file.write(data)
            block = list(islice(lines, block_lines))
    with folder.create(f"{shard}.idx") as file:
        file.write(b"\n".join(b"%b %b %d %d" % entry for entry in block_index))
    yield pa.record_batch(
        {"first": [block_index[0][0]], "last": [block_index[-1][1]], "shard": [shard]}
    )


def write_capture_index(
    captures: DataFrame, path: str, block_lines: int = BLOCK_LINES
) -> None:
    """Index the materialized ``captures`` by ``url`` and ``timestamp``, writing to the new folder ``path``.

    All other columns are included in the index lines. The shard manifest is committed last and lists only files
    written by successful tasks.
    """
    spark = captures.sparkSession
    keyed = captures.select(
        url_key(col("url")).alias("key"),
        "timestamp",
        to_json(struct("*").dropFields("timestamp")).alias("json"),
    )
    # Range-partition on all columns so the captures of a hot URL are spread across shards.
    ordered = keyed.repartitionByRange(
        get_full_parallelism(spark), *keyed.columns
    ).sortWithinPartitions(*keyed.columns)
    lines = ordered.select(concat_ws(" ", *keyed.columns).cast("binary").alias("line"))
    write = partial(
        _write_shard, folder=resolve_folder(spark, path), block_lines=block_lines
    )
    store(
        lines.mapInArrow(write, "first binary, last binary, shard string"),
        f"{path}/{_SHARD_MANIFEST}",
    )


def _parse_key(line: bytes) -> bytes:
    return line.partition(b" ")[0]


def _find_overlapping_ranges(
    ranges: Sequence[_KeyRange], low: bytes, high: bytes
) -> Sequence[_KeyRange]:
    """Return the ranges that overlap the interval ``[low, high)``. ``ranges`` must be sorted by key."""
    start = bisect_left(ranges, low, key=attrgetter("last"))
    return ranges[start : bisect_left(ranges, high, start, key=attrgetter("first"))]


def _find_blocks(
    batches: Iterator[pa.RecordBatch], folder: Folder, shards: list[_KeyRange]
) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=2)
    def read_block_index(shard: str) -> list[_KeyRange]:
        entries = (
            line.split(b" ") for line in folder.read(f"{shard}.idx").split(b"\n")
        )
        return [
            _KeyRange(first, last, shard, int(offset), int(length))
            for first, last, offset, length in entries
        ]

    for batch in batches:
        matches = [
            {
                "shard": block.shard,
                "offset": block.offset,
                "length": block.length,
                **bounds,
            }
            for bounds in batch.to_pylist()
            for shard in _find_overlapping_ranges(shards, **bounds)
            for block in _find_overlapping_ranges(
                read_block_index(shard.shard), **bounds
            )
        ]
        if matches:
            yield pa.RecordBatch.from_pylist(matches)


def _search_blocks(
    batches: Iterator[pa.RecordBatch], folder: Folder
) -> Iterator[pa.RecordBatch]:
    with RangeReader(folder) as reader:

        @lru_cache(maxsize=1)
        def read_block(
            shard: str, offset: int, length: int
        ) -> tuple[list[bytes], list[bytes]]:
            lines = gzip.decompress(
                reader.read(f"{shard}.cdxj.gz", offset, length)
            ).split(b"\n")[:-1]
            return [_parse_key(line) for line in lines], lines

        def iter_matches() -> Iterator[bytes]:
            """Yield each match once, even for nested ranges: ranges are sorted per block, so searches resume."""
            previous_location, stop = None, 0
            for batch in batches:
                for *location, low, high in zip(*batch.to_pydict().values()):
                    keys, lines = read_block(*location)
                    start = bisect_left(
                        keys, low, stop if location == previous_location else 0
                    )
                    previous_location = location
                    stop = bisect_left(keys, high, start)
                    yield from lines[start:stop]

        matches = iter_matches()
        while lines := list(islice(matches, 10 * BLOCK_LINES)):
            yield pa.record_batch({"line": pa.array(lines, pa.string())})


def look_up_captures(
    urls: DataFrame, path: str, schema: str, by_prefix: bool = False
) -> DataFrame:
    """Return the captures whose key equals that of a ``url`` in ``urls``, or starts with it if ``by_prefix`` is set.

    ``schema`` is a DDL string of the columns to return. Each capture is returned once, however many URLs match it.
    Only the shard manifest, one row per task that wrote the index, is collected to the driver.
    """
    spark = urls.sparkSession
    folder = resolve_folder(spark, path)
    num_partitions = get_full_parallelism(spark)
    shards = sorted(
        _KeyRange(**shard)
        for shard in spark.read.parquet(f"{path}/{_SHARD_MANIFEST}")
        .toArrow()
        .to_pylist()
    )
    keys = urls.select(url_key(col("url")).cast("binary").alias("low")).distinct()
    # Exclusive upper bound: no key contains the byte 0xFF, and no key sorts between a key and that key plus 0x00.
    query_ranges = keys.withColumn(
        "high", concat("low", lit(b"\xff" if by_prefix else b"\x00"))
    )
    blocks = (
        query_ranges.repartitionByRange(num_partitions, "low")
        .sortWithinPartitions("low")
        .mapInArrow(
            partial(_find_blocks, folder=folder, shards=shards),
            "shard string, offset long, length long, low binary, high binary",
        )
    )
    lines = (
        blocks.repartition(num_partitions, "shard", "offset")
        .sortWithinPartitions("shard", "offset", "low")
        .mapInArrow(partial(_search_blocks, folder=folder), "line string")
    )
    return lines.select(inline(array(from_json(split("line", " ", 3)[2], schema))))
