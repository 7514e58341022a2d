"""Test WARC archives and their capture index. The pages and URLs are synthetic test data."""

import gzip
import re
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from pitchlake.llm.capture_index import url_key
from pitchlake.llm.warc import fetch_records, write_archive
from pitchlake.operators.relational import create_local_df
from tests.builders import values
from tests.llm.corpora import with_conflicting_columns

PAGES = [
    (9, "http://example.org/copy", "<p>twice</p>"),
    (-3, "http://example.org/first", "<p>twice</p>"),
    (10, None, None),
    (11, "", ""),
    (12, "http://example.org/a b\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (13, "no url: at all \x00 é\u2028", "é😀\x00"),
    (14, "https://blog.example.org/long", "long " * 1_000_000),
    *(
        (100 + n, "http://example.com/hot", f"<p>version {n % 30}</p>")
        for n in range(60)
    ),
    *(
        (200 + n, f"https://site{n % 7}.example.net/{n}", f"<p>{n}</p>")
        for n in range(100)
    ),
]


def make_pages(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_local_df(
            spark, rows, {"page_id": "bigint", "url": "string", "html": "string"}
        )
    )


def fetch_page_ids(
    spark, archive: Path, *urls: str, by_prefix: bool = False
) -> list[int]:
    urls_df = create_local_df(spark, [(url,) for url in urls], {"url": "string"})
    return [
        page_id
        for (page_id,) in values(
            fetch_records(urls_df, str(archive), by_prefix), "page_id"
        )
    ]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("crawl") / "an archive"
    write_archive(
        make_pages(spark, PAGES),
        str(folder),
        captured_at=datetime(2024, 5, 6, 7, tzinfo=UTC),
        block_lines=4,
    )
    return folder


def test_all_pages_round_trip(spark, archive):
    first_id_by_payload = {
        html or "": page_id for page_id, _, html in sorted(PAGES, reverse=True)
    }
    expected = [
        (
            page_id,
            (html or "").encode(),
            *(("response", None) if first_id == page_id else ("revisit", first_id)),
        )
        for page_id, _, html in sorted(PAGES)
        for first_id in [first_id_by_payload[html or ""]]
    ]
    records = fetch_records(make_pages(spark, PAGES), str(archive))
    assert values(records, "page_id", "payload", "record_type", "refers_to") == expected


def test_files_follow_warc_format(archive):
    records = {}
    for file in archive.glob("records/*"):
        remaining = gzip.decompress(file.read_bytes())
        assert remaining.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]+)", header.decode()))
            length = int(fields["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            records[fields["WARC-Record-ID"]], remaining = (
                fields,
                remaining[:length],
            ), remaining[length + 4 :]
    by_page = {
        int(fields["Page-ID"]): (fields, block)
        for fields, block in records.values()
        if "Page-ID" in fields
    }
    assert len(by_page) == len(PAGES) and by_page[12][0]["WARC-Type"] == "response"
    revisit, block = by_page[9]
    assert (
        records[revisit["WARC-Refers-To"]] == by_page[-3]
        and by_page[-3][1] == block + b"<p>twice</p>"
    )
    assert revisit["WARC-Date"] == "2024-05-06T07:00:00Z"
    assert (
        by_page[10][0]["WARC-Payload-Digest"] == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    )


def test_block_indexes_describe_sorted_blocks(archive):
    shards = []
    for index_file in archive.glob("index/*.idx"):
        data = index_file.with_suffix(".cdxj.gz").read_bytes()
        keys = []
        for first_key, last_key, offset, length in (
            line.split(b" ") for line in index_file.read_bytes().split(b"\n")
        ):
            lines = gzip.decompress(data[int(offset) :][: int(length)]).splitlines()
            keys += [line.split(b" ")[0] for line in lines]
            assert len(lines) <= 4 and (first_key, last_key) == (
                keys[-len(lines)],
                keys[-1],
            )
        shards.append(keys)
    keys = [key for shard in sorted(shards) for key in shard]
    assert keys == sorted(keys) and len(keys) == len(PAGES)
    assert sum(b"com,example)/hot" in shard for shard in shards) > 1


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org:443/a?y=1&x=2#top", "org,example)/a?x=2&y=1"),
        ("http://user@a.b.example.com.:8080", "com,example,b,a:8080)/"),
        ("example.org/?", "org,example)/"),
        ("http://[::1]/a@b c", "[::1])/a@b%20c"),
        (None, ")/"),
    ],
)
def test_url_key_canonicalization(spark, url, key):
    assert spark.range(1).select(url_key(lit(url).cast("string"))).first()[0] == key


def test_exact_and_prefix_lookups(spark, archive):
    assert fetch_page_ids(
        spark, archive, "https://WWW.example.com/hot#x", "example.com/hot"
    ) == list(range(100, 160))
    assert fetch_page_ids(spark, archive, "example.com/ho", "a.aaa", "z.zzz") == []
    assert fetch_page_ids(spark, archive, "example.org/", by_prefix=True) == [-3, 9, 12]


def test_lookup_reads_only_matching_byte_ranges_and_detects_corruption(
    spark, archive, tmp_path
):
    archive_copy = Path(shutil.copytree(archive, tmp_path / "moved"))
    location = (
        spark.read.parquet(f"{archive_copy}/captures.parquet")
        .filter("page_id = 250")
        .first()
        .place
    )
    for file in archive_copy.glob("records/*"):
        record_bytes = (
            file.read_bytes()[location.offset :][: location.length]
            if file.name == location.file
            else b""
        )
        file.write_bytes(bytes(location.offset) + record_bytes)
    assert fetch_page_ids(spark, archive_copy, "site1.example.net/50") == [250]
    with pytest.raises(PythonException):
        fetch_page_ids(spark, archive_copy, "site2.example.net/51")


def test_small_payloads_are_never_revisits_and_ids_are_deduplicated(spark, tmp_path):
    rows = [
        (1, "u", "éé"),
        (2, "u", "éé"),
        (3, "u", "abc"),
        (4, "u", "abc"),
        (4, "u", "abc"),
        (None, "u", "x"),
    ]
    write_archive(make_pages(spark, rows), str(tmp_path), least_revisit_bytes=4)
    records = fetch_records(make_pages(spark, rows), str(tmp_path))
    assert values(records, "page_id", "refers_to") == [
        (1, None),
        (2, 1),
        (3, None),
        (4, None),
    ]


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    write_archive(make_pages(spark, []), str(tmp_path))
    assert fetch_page_ids(spark, tmp_path, "example.org") == []
    with pytest.raises(FileExistsError):
        write_archive(make_pages(spark, []), str(tmp_path))


def test_nested_prefixes_fetch_each_record_once(spark, tmp_path):
    paths = ["", "a", "a/1", "a/2", "a/2/x", "b", "c"]
    rows = [
        (page_id, f"https://example.org/{path}", path)
        for page_id, path in enumerate(paths)
    ]
    pages = create_local_df(
        spark, rows, {"page_id": "bigint", "url": "string", "html": "string"}
    )
    write_archive(pages, str(tmp_path), block_lines=3)
    assert values(
        fetch_records(pages, str(tmp_path), by_prefix=True), "page_id"
    ) == values(pages, "page_id")
