"""Test that ARC-to-WARC conversion preserves records. All archives and corruption are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import uuid

import pytest
from pyspark.sql.functions import col

from tests.samples import create_df, values
from windrow.llm.arc import parse_arc, to_warc
from windrow.llm.archive_files import gzip_member, read_files
from windrow.llm.warc import FIELDS, parse_warc, resolve_revisits, write_warc

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# Contains a fake header line, a fake record terminator and non-text bytes.
ADVERSARIAL_PAYLOAD = (
    b"\nhttp://example.com/ 0.0.0.0 19990101000000 text/html 5\n\r\n\r\nWARC/1.1\xff\x00"
    * 2
)


def record(url, block, version=1, date="19961104142103", kind="text/html"):
    v2_fields = " 200 fac069 - 209 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def header(version):
    return record(
        "filedesc://old.arc", b"%d 0 Test\nURL and so on\n" % version, version
    )


def files(spark, **contents):
    return create_df(spark, "path string, content binary, url int", contents.items())


def test_parses_arc_v1_and_v2_by_declared_length(spark):
    v1_archive = header(1) + record(
        "http://example.com/a b",
        HTTP_HEADER + ADVERSARIAL_PAYLOAD,
        kind="text/html; charset=x",
    )
    v2_archive = gzip.compress(header(2)) + gzip.compress(
        record("dns:example.com", b"", version=2)
    )
    parsed = parse_arc(files(spark, a=v1_archive, b=v2_archive, c=b"", d=None)).filter(
        "offset > 0"
    )
    columns = ("version", "url", "content_type", "result_code", "location", "payload")
    assert values(parsed, *columns) == [
        (
            1,
            "http://example.com/a b",
            "text/html; charset=x",
            None,
            None,
            ADVERSARIAL_PAYLOAD,
        ),
        (2, "dns:example.com", "text/html", "200", None, b""),
    ]


def test_reports_corruption_and_keeps_valid_records(spark):
    valid_record = record("http://example.com/", HTTP_HEADER + b"page")
    corrupt_files = files(
        spark,
        a=valid_record + b"two lines\nof noise\n" + valid_record + valid_record[:-3],
        b=gzip.compress(valid_record) + gzip.compress(valid_record)[:20],
    )
    parsed = parse_arc(corrupt_files)
    assert [
        row[2:] for row in values(parsed, "archive", "offset", "problem", "payload")
    ] == [
        (None, b"page"),
        ("unreadable", None),
        (None, b"page"),
        ("truncated", b"pa"),
        (None, b"page"),
        ("broken gzip", None),
    ]
    assert values(to_warc(parsed), "truncated") == [(None,)] * 3 + [("unspecified",)]


def test_converted_records_round_trip_through_files(spark, tmp_path):
    arc_files = files(
        spark,
        a=header(1)
        + record(
            "http://example.com/late",
            HTTP_HEADER + ADVERSARIAL_PAYLOAD,
            date="20010203040506",
        )
        + record("http://example.com/small", HTTP_HEADER + b"x" * 99) * 2
        + record("ftp://example.com/file", b"y" * 3_000_000, date="19961399000000"),
        b=header(2)
        + record(
            "http://example.com/early", HTTP_HEADER + ADVERSARIAL_PAYLOAD, version=2
        ),
    )
    converted = to_warc(parse_arc(arc_files))
    write_warc(converted, f"{tmp_path}/warc")
    stored = parse_warc(read_files(spark, f"{tmp_path}/warc"))
    columns = (*FIELDS, "http_head", "payload")
    assert values(stored.filter("problem IS NULL"), *columns) == values(
        converted, *columns
    )

    assert values(
        stored.filter("record_type <> 'warcinfo'"), "record_type", "date"
    ) == [
        ("resource", "1970-01-01T00:00:00Z"),
        *[("response", "1996-11-04T14:21:03Z")] * 3,
        ("revisit", "2001-02-03T04:05:06Z"),
    ]
    assert (
        len(
            {
                uuid.UUID(record_id.strip("<>"))
                for (record_id,) in values(stored, "record_id")
            }
        )
        == 7
    )
    revisit = resolve_revisits(stored, col("target_uri")).filter(
        "record_type = 'revisit'"
    )
    assert values(revisit, "original_label", "payload_bytes", "payload_sha256") == [
        (
            "http://example.com/early",
            len(ADVERSARIAL_PAYLOAD),
            hashlib.sha256(ADVERSARIAL_PAYLOAD).hexdigest(),
        )
    ]
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("warc/*.warc.gz")
    )
    assert (
        decompressed.startswith(b"WARC/1.1\r\nWARC-Type: ")
        and decompressed.count(ADVERSARIAL_PAYLOAD) == 1
    )


@pytest.fixture(params=["10m", "-1"])
def with_and_without_broadcasts(request, spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def build_crawl_archive(host):
    """Build a 90-page archive in which every third page has the same payload."""
    pages = (
        b"%b %100d" % (host.encode(), n) if n % 3 else ADVERSARIAL_PAYLOAD
        for n in range(90)
    )
    return header(1) + b"".join(
        record(f"http://{host}.example/{n}", HTTP_HEADER + page)
        for n, page in enumerate(pages)
    )


@pytest.mark.usefixtures("with_and_without_broadcasts")
def test_preserves_archive_grouping_and_order_with_many_revisits(spark, tmp_path):
    arc_files = files(spark, **{host: build_crawl_archive(host) for host in "abcdef"})
    write_warc(to_warc(parse_arc(arc_files)), f"{tmp_path}/warc")
    stored = parse_warc(read_files(spark, f"{tmp_path}/warc"))

    uris = [row.target_uri for row in stored.collect()]
    assert {tuple(uris[start : start + 91]) for start in range(0, len(uris), 91)} == {
        (None, *(f"http://{host}.example/{n}" for n in range(90))) for host in "abcdef"
    }
    revisits = resolve_revisits(stored, col("target_uri")).filter(
        "record_type = 'revisit'"
    )
    assert values(revisits, "original_label") == [("http://a.example/0",)] * (
        6 * 30 - 1
    )


@pytest.mark.usefixtures("with_and_without_broadcasts")
def test_duplicate_files_and_paths_preserve_record_count_and_payloads(spark):
    repeated = record("http://example.com/", HTTP_HEADER + ADVERSARIAL_PAYLOAD)
    unique = record("http://example.com/", HTTP_HEADER + b"z" * 100)
    rows = [
        (None, repeated + repeated),
        (None, repeated + repeated),
        (None, repeated + unique),
    ]
    converted = to_warc(
        parse_arc(create_df(spark, "path string, content binary", rows))
    )
    resolved = resolve_revisits(converted, col("target_uri"))
    assert values(resolved, "record_type", "payload_bytes") == [
        ("response", 100),
        *[("response", len(ADVERSARIAL_PAYLOAD))] * 3,
        *[("revisit", len(ADVERSARIAL_PAYLOAD))] * 2,
    ]


def test_reports_corrupt_warc_records(spark):
    warc_header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: a\r\n b\r\nContent-Length: 4\r\n"
    bad_digest_record = (
        warc_header
        + b"WARC-Block-Digest: sha256:"
        + b"0" * 64
        + b"\r\n\r\ndata\r\n\r\n"
    )
    parsed = parse_warc(
        files(spark, a=bad_digest_record + b"noise\r\n" + warc_header + b"\r\nda")
    )
    assert values(parsed, "problem", "target_uri") == [
        ("truncated", "a b"),
        ("unreadable", None),
        ("wrong digest", "a b"),
    ]


def test_row_separator_completes_gzip_member_of_any_size():
    for content in (b"", b"z" * (2**24 + 5)):
        assert gzip.decompress(gzip_member(content) + b"\0") == content


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(to_warc(parse_arc(files(spark))), f"{tmp_path}/warc")
    assert parse_warc(read_files(spark, f"{tmp_path}/warc")).isEmpty()
