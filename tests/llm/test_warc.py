"""All pages and archives in this file, including the corrupt ones, are synthetic test data."""

import base64
import gzip
import hashlib
import json
import zlib

import pytest

from macroframe.llm.markup import parse_page
from macroframe.llm.warc import derive_records, read_archives, write_archives
from macroframe.session import create_small_df
from tests.building import rows

PAGE_HTML = (
    '<!DOCTYPE html><html lang="fr"><head><meta name=robots content="none"><title>Caf&eacute;</title>'
    '<script src="t.js">var p = "</p>";</script></head><body><!-- <p>no</p> -->'
    "<p>Un  <b>café</b>,\n 1 < 2<br><A HREF='/a?x=1&amp;y=>'>la <i>suite</i></A></body></html>"
)
PAGE_TEXT = "Un café,\n1 < 2\nla suite"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_response_record(body, *headers, kind="response", stated=None):
    block = (
        "\r\n".join(
            [
                "HTTP/1.1 200 All right",
                *(headers or ["Content-Type: text/html"]),
                "",
                "",
            ]
        ).encode()
        + body
    )
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{zlib.crc32(block)}>\r\n"
        "WARC-Date: 2020-01-02T03:04:05Z\r\nwarc-target-uri: https://example.org/é\r\nX-Note: folded\r\n\tline\r\n"
        f"WARC-Block-Digest: {sha1(block)}\r\nWARC-Payload-Digest: {stated or sha1(body)}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def run_derive_records(spark, records, **options):
    return derive_records(
        create_small_df(spark, enumerate(records), "n int, record binary"), **options
    )


def parse_warc_record(record):
    warc_header, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(
        line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]
    )
    block = rest[:-4]
    assert (int(fields["Content-Length"]), fields["WARC-Block-Digest"]) == (
        len(block),
        sha1(block),
    )
    return fields, block.decode()


def test_derived_records_are_linked_and_preserve_source_headers_and_digests(spark):
    source = make_response_record(
        PAGE_HTML.encode(), "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b"
    )
    metadata, conversion = run_derive_records(spark, [source]).collect()
    (metadata_fields, block), (conversion_fields, text) = parse_warc_record(
        metadata.record
    ), parse_warc_record(conversion.record)
    envelope = json.loads(block)["Envelope"]
    headers = envelope["WARC-Header-Metadata"]
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]

    assert text == PAGE_TEXT and metadata.source_digests_hold
    assert (
        metadata_fields["WARC-Concurrent-To"]
        == conversion_fields["WARC-Record-ID"]
        == conversion.record_id
        != metadata.record_id
    )
    for fields in (metadata_fields, conversion_fields):
        assert (
            fields["WARC-Refers-To"] == headers["WARC-Record-ID"] == metadata.refers_to
        )
        assert (fields["WARC-Target-URI"], fields["WARC-Date"]) == (
            "https://example.org/é",
            "2020-01-02T03:04:05Z",
        )
        assert (
            fields["WARC-Source-Payload-Digest"]
            == headers["WARC-Payload-Digest"]
            == sha1(PAGE_HTML.encode())
        )
    assert headers["X-Note"] == "folded line"
    assert http["Headers"] == {"Content-Type": "text/html", "Set-Cookie": ["a", "b"]}
    assert http["Response-Message"] == {
        "Version": "HTTP/1.1",
        "Status": "200",
        "Reason": "All right",
    }
    assert http["HTML-Metadata"] == {
        "Head": {
            "Title": "Café",
            "Language": "fr",
            "Metas": [{"name": "robots", "content": "none"}],
        },
        "Links": [
            {"path": "SCRIPT@/src", "url": "t.js"},
            {"path": "A@/href", "url": "/a?x=1&y=>", "text": "la suite"},
        ],
    }


def test_bodies_are_dechunked_decompressed_and_decoded(spark):
    html_header = "Content-Type: text/html"
    gzipped = gzip.compress(PAGE_HTML.encode())
    chunked = b"a;x=1\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:10],
        len(gzipped) - 10,
        gzipped[10:],
    )
    records = [
        make_response_record(
            chunked, html_header, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
        ),
        make_response_record(
            zlib.compress(PAGE_HTML.encode()), html_header, "Content-Encoding: deflate"
        ),
        make_response_record(
            PAGE_HTML.encode(),
            f"{html_header}; charset=nonsense",
            "Transfer-Encoding: chunked",
        ),
        make_response_record(
            PAGE_HTML.encode("latin-1"), f"{html_header}; charset=ISO-8859-1"
        ),
        make_response_record(
            b'<meta charset="windows-1252">' + PAGE_HTML.encode("latin-1")
        ),
        make_response_record(PAGE_TEXT.encode("utf-16"), "Content-Type: text/plain"),
    ]
    conversions = (
        run_derive_records(spark, records).filter("warc_type = 'conversion'").collect()
    )
    assert [parse_warc_record(row.record)[1] for row in conversions] == [
        PAGE_TEXT
    ] * len(records)


def test_handles_malformed_and_edge_case_records(spark):
    records = [
        None,
        make_response_record(b"cut off")[:-8],
        make_response_record(b"", kind="request"),
        make_response_record(
            b"\x89PNG", "Content-Type: image/png", stated=sha1(b"other")
        ),
        make_response_record(
            gzip.compress(b" " * 5000),
            "Content-Type: text/html",
            "Content-Encoding: gzip",
        ),
        make_response_record(b""),
    ]
    assert rows(
        run_derive_records(spark, records, max_body_bytes=99),
        "n",
        "warc_type",
        "source_digests_hold",
        "problem",
    ) == [
        (0, None, None, "no WARC header"),
        (1, None, None, "the record is cut off"),
        (3, "metadata", False, None),
        (4, "metadata", True, "the compressed body is cut off or holds over 99 bytes"),
        (5, "conversion", True, None),
        (5, "metadata", True, None),
    ]


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a x="', "<!--", "<script>", "<a href=x>", "&#1", "1"]
)
def test_long_malformed_markup_is_parsed_in_linear_time(piece):
    assert parse_page("<p>start</p>&#" + piece * 200_000).text.startswith("start")


def test_archive_round_trip(spark, tmp_path):
    embedded_header_record = make_response_record(
        b"x\r\n\r\nWARC/1.0\r\n\r\n" * 100_000, "Content-Type: text/plain"
    )
    records = [
        make_response_record(PAGE_HTML.encode()),
        embedded_header_record,
        make_response_record(b""),
    ]
    (crawl_dir := tmp_path / "crawl").mkdir()
    (crawl_dir / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (crawl_dir / "b.warc").write_bytes(records[0] + embedded_header_record[:-99])

    source_df = read_archives(spark, str(crawl_dir))
    assert [row[1:] for row in rows(source_df)] == [
        *((position, record, None) for position, record in enumerate(records)),
        (0, records[0], None),
        (1, None, "the record is cut off"),
    ]
    derived_df = derive_records(source_df)
    write_archives(derived_df, f"{tmp_path}/derived")
    written_records = rows(read_archives(spark, f"{tmp_path}/derived"), "record")
    assert written_records == rows(derived_df.filter("record IS NOT NULL"), "record")
    assert (len(written_records), len(set(written_records))) == (8, 6)
