"""Write web pages to WARC 1.1 archives with a capture index, and fetch them by URL.

An archive is a folder: ``records`` contains ``.warc.gz`` files with one gzip member per record, ``captures.parquet``
stores each record's location, and ``index`` is the capture index. Each task attempt writes its own file, and only
files referenced by the committed table belong to the archive, so executor loss cannot corrupt it.
"""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from pitchlake.llm.arrays import slice_batches
from pitchlake.llm.capture_index import (
    BLOCK_LINES,
    escape_url,
    look_up_captures,
    write_capture_index,
)
from pitchlake.llm.files import (
    Folder,
    RangeReader,
    resolve_folder,
    resolve_output_folder,
)
from pitchlake.llm.tables import ScratchTables, deduplicate_by_key, store
from pitchlake.session import get_full_parallelism

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    + _BLANK_LINE
)
_LOCATION_TYPE = "struct<file: string, offset: long, length: long>"
_BATCH_BYTES = 2**22
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    header_text = "".join(
        f"\r\n{name}: {value}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    )
    return gzip.compress(
        b"WARC/1.1" + header_text.encode() + _BLANK_LINE + block + _BLANK_LINE,
        compresslevel=4,
        mtime=0,
    )


def _parse_record(gzip_member: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's WARC headers and the HTTP response body from its content block."""
    header_bytes, _, remainder = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    return (
        headers,
        remainder[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2],
    )


def _format_page_record(page: Mapping, crawl: uuid.UUID, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{uuid.uuid5(crawl, str(page['page_id'])).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] or _PLACEHOLDER_URL,
        "WARC-Payload-Digest": f"sha1:{_compute_digest(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{uuid.uuid5(crawl, str(original['page_id'])).urn}>",
            "WARC-Refers-To-Target-URI": original["url"] or _PLACEHOLDER_URL,
            "WARC-Refers-To-Date": date,
        }
    return _format_record(
        headers, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    )


def _write_records(
    batches: Iterator[pa.RecordBatch], folder: Folder, crawl: uuid.UUID, date: str
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    filename = f"{uuid.uuid4().hex}.warc.gz"
    warcinfo_headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(crawl, filename).urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    with folder.create(f"records/{filename}") as file:
        file.write(
            _format_record(
                warcinfo_headers,
                b"software: pitchlake\r\nformat: WARC File Format 1.1\r\n",
            )
        )
        for pages in slice_batches(
            chain([first_batch], batches), "payload", _BATCH_BYTES
        ):
            locations = []
            for page in pages.to_pylist():
                record = _format_page_record(page, crawl, date)
                locations.append((filename, file.tell(), len(record)))
                file.write(record)
            yield pa.record_batch(
                {
                    "page_id": pages["page_id"],
                    "url": pages["url"],
                    "refers_to": pages["original"].flatten()[0],
                    "place": pa.StructArray.from_arrays(
                        list(zip(*locations)), ["file", "offset", "length"]
                    ),
                }
            )


def _mark_duplicate_payloads(
    pages: DataFrame, least_revisit_bytes: int, scratch: ScratchTables
) -> DataFrame:
    """Add ``original``: for duplicates, the lowest-id page with the same payload, and null for all other pages."""
    hashed_df = pages.withColumn("content", unhex(sha2("payload", 256)))
    originals_df = (
        hashed_df.where(F.length("payload") >= least_revisit_bytes)
        .groupBy("content")
        .agg(F.min(struct("page_id", "url")).alias("first"), count("*").alias("n"))
    )
    return hashed_df.join(
        scratch.store(originals_df.where("n > 1")), "content", "left"
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "if(first.page_id != page_id, first, NULL) AS original",
    )


def write_archive(
    pages: DataFrame,
    path: str,
    least_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to the new folder ``path`` and build the index.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Among identical payloads of at least
    ``least_revisit_bytes``, the page with the lowest id is written as a response record and the others as revisit
    records. Spaces and line breaks in URLs are percent-encoded. A null or empty URL is recorded as ``about:blank``
    and can be fetched by looking up null.

    Pages with a null id are dropped, and duplicate ids are deduplicated by keeping the greatest payload. Other
    columns are ignored. Empty input produces an archive with no records.
    """
    spark = pages.sparkSession
    folder = resolve_output_folder(spark, path)
    capture_time = (captured_at or datetime.now()).astimezone(UTC)
    pages = pages.select(
        col("page_id").cast("long"),
        escape_url(col("url")).alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    with ScratchTables(spark) as scratch:
        locations_df = _mark_duplicate_payloads(
            deduplicate_by_key(pages, "page_id", "payload"),
            least_revisit_bytes,
            scratch,
        ).mapInArrow(
            partial(
                _write_records,
                folder=folder,
                crawl=uuid.uuid4(),
                date=f"{capture_time:%Y-%m-%dT%H:%M:%SZ}",
            ),
            f"page_id long, url string, refers_to long, place {_LOCATION_TYPE}",
        )
        captures = store(locations_df, f"{path}/captures.parquet")
    # Store the original payload's location in each revisit's index entry to avoid a second lookup on read.
    responses = captures.where("refers_to IS NULL")
    revisits = captures.join(
        responses.selectExpr("page_id AS refers_to", "place AS payload_place"),
        "refers_to",
    )
    index_entries = responses.unionByName(revisits, allowMissingColumns=True).drop(
        "refers_to"
    )
    write_capture_index(
        index_entries.withColumn("timestamp", lit(f"{capture_time:%Y%m%d%H%M%S}")),
        f"{path}/index",
        block_lines,
    )


def _read_records(
    batches: Iterator[pa.RecordBatch], folder: Folder
) -> Iterator[pa.RecordBatch]:
    with RangeReader(folder) as record_reader, RangeReader(folder) as original_reader:

        def read_record(
            reader: RangeReader, file: str, offset: int, length: int
        ) -> tuple[dict[str, str], bytes]:
            return _parse_record(reader.read(f"records/{file}", offset, length))

        read_original = lru_cache(maxsize=8)(partial(read_record, original_reader))
        rows, buffered_bytes = [], 0
        for capture in chain.from_iterable(batch.to_pylist() for batch in batches):
            headers, payload = read_record(record_reader, **capture["place"])
            refers_to = None
            if headers["WARC-Type"] == "revisit":
                original_headers, payload = read_original(**capture["payload_place"])
                refers_to = int(original_headers["Page-ID"])
            digest = _compute_digest(payload)
            if headers["WARC-Payload-Digest"] != f"sha1:{digest}":
                raise ValueError(
                    f"the payload of the record at {capture['place']} does not have its digest"
                )
            values = (
                int(headers["Page-ID"]),
                headers["WARC-Target-URI"],
                headers["WARC-Type"],
                refers_to,
                digest,
                payload,
            )
            rows.append(dict(zip(_RECORD_SCHEMA.names, values)))
            buffered_bytes += len(payload) + capture["place"]["length"]
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def fetch_records(urls: DataFrame, path: str, by_prefix: bool = False) -> DataFrame:
    """Look up each ``url`` in ``urls`` in the index of the archive at ``path`` and read the matching records.

    URLs that differ only in scheme, case, ``www.``, default port, query parameter order or fragment are treated as
    the same URL, whose records are returned once. With ``by_prefix``, everything under a URL, such as an entire
    host, also matches.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the original page's id, for revisits), the full
    ``payload`` (resolved for revisits too) and its base32 ``payload_digest``. The read fails if a payload does not
    match the digest in its record. Unknown URLs produce no rows.
    """
    spark = urls.sparkSession
    captures = look_up_captures(
        urls,
        f"{path}/index",
        f"place {_LOCATION_TYPE}, payload_place {_LOCATION_TYPE}",
        by_prefix,
    )
    partitioned_captures = captures.repartition(
        get_full_parallelism(spark), "place.file", expr("place.offset DIV 1048576")
    )
    return partitioned_captures.sortWithinPartitions(
        "place.file", "place.offset"
    ).mapInArrow(
        partial(_read_records, folder=resolve_folder(spark, path)),
        from_arrow_schema(_RECORD_SCHEMA),
    )
