"""Tests for WARC processing. All records, hosts and pages are synthetic; some are intentionally corrupted."""

import base64
import gzip
import hashlib
import json
import random
import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from setlake.llm import warc
from setlake.llm.__main__ import main
from setlake.llm.web_text import parse_page
from tests.helpers import assert_rows_equal, make_df

RECORD_SCHEMA = "header string, block binary"
PAGE_HTML = (
    '<!DOCTYPE html><html><head><title>Caf&eacute; &amp; more</title><meta name="author" content="N. N.">'
    '<script src="/app.js">var end = "</p>";</script><style>p {}</style></head><body><!-- <p>hidden</p> -->'
    "<h1>Me<b>nu</b></h1><p title=\"a > b\">1 < 2\n and <A HREF='../soup?a=1&amp;b=2'>hot <i>soup</i></a><br>&lt;b&gt;"
)
PAGE_TEXT = "Menu\n1 < 2 and hot soup\n<b>"


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(
    name: str, body: bytes, *http_headers: str, **overrides: str
) -> tuple[str, bytes]:
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2025-01-02T03:04:05Z",
        "WARC-Target-URI": f"http://host.example/dir/{name}",
        "WARC-Block-Digest": sha1(block),
        "WARC-Payload-Digest": overrides.get("payload_digest", sha1(body)),
        "X-Note": "folded\r\n  over two lines",
        "Content-Length": len(block),
    }
    return (
        "\r\n".join(
            ["WARC/1.0", *(f"{name}: {value}" for name, value in fields.items())]
        ),
        block,
    )


def parse_header_fields(header: str) -> dict:
    return dict(line.split(": ", 1) for line in header.split("\r\n")[1:])


def derived(spark, records) -> dict:
    rows = warc.derive_records(
        make_df(spark, RECORD_SCHEMA, records).selectExpr(
            "*", "1 AS http", "'x' AS refers_to"
        )
    ).collect()
    return {
        (row.refers_to and row.refers_to[10:-1], row.warc_type): row for row in rows
    }


def test_response_yields_linked_metadata_and_conversion_records(spark):
    header, block = response(
        "menu",
        PAGE_HTML.encode(),
        "Content-Type: text/html",
        "Set-Cookie: a=1",
        "Set-Cookie: b=2",
    )
    records = derived(spark, [(header, block)])
    metadata = records["menu", "metadata"]
    conversion = records["menu", "conversion"]
    assert conversion.block.decode() == PAGE_TEXT
    assert (
        parse_header_fields(metadata.header)["WARC-Concurrent-To"]
        == conversion.record_id
        != metadata.record_id
    )
    for record in (metadata, conversion):
        assert (
            parse_header_fields(record.header).items()
            >= {
                "WARC-Type": record.warc_type,
                "WARC-Record-ID": record.record_id,
                "WARC-Refers-To": "<urn:test:menu>",
                "WARC-Target-URI": "http://host.example/dir/menu",
                "WARC-Date": "2025-01-02T03:04:05Z",
                "WARC-Source-Block-Digest": sha1(block),
                "WARC-Source-Payload-Digest": sha1(PAGE_HTML.encode()),
                "WARC-Block-Digest": sha1(record.block),
                "Content-Length": str(len(record.block)),
            }.items()
        )

    envelope = json.loads(metadata.block)
    source_fields = parse_header_fields(header.replace("\r\n  ", " "))
    assert {
        field["name"]: field["value"] for field in envelope["warc"]["headers"]
    } == source_fields
    assert [field["value"] for field in envelope["http"]["headers"]] == [
        "text/html",
        "a=1",
        "b=2",
    ]
    assert (
        envelope["digests"]["block_verified"]
        and envelope["digests"]["payload_verified"]
    )
    assert envelope["page"] == {
        "title": "Café & more",
        "metas": [{"name": "author", "value": "N. N."}],
        "links": [
            {"element": "script", "url": "http://host.example/app.js"},
            {
                "element": "a",
                "url": "http://host.example/soup?a=1&b=2",
                "text": "hot soup",
            },
        ],
    }


def test_decodes_http_encodings_and_charsets(spark):
    compressed = gzip.compress("<p>grüß</p>".encode("latin-1"))
    chunked = b"5\r\n%s\r\n%x;ext\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    html_header = "Content-Type: text/html"
    records = derived(
        spark,
        [
            response(
                "a",
                chunked,
                f"{html_header}; charset=latin1",
                "Transfer-Encoding: chunked",
                "Content-Encoding: gzip",
            ),
            response(
                "b",
                '<meta charset="cp1252">grüß'.encode("cp1252"),
                f"{html_header}; charset=nonsense",
            ),
            response("c", "grüß".encode("utf-16"), "content-type: TEXT/PLAIN"),
            response("d", b"<p>gr\xff", html_header),
        ],
    )
    assert [records[name, "conversion"].block.decode() for name in "abcd"] == [
        "grüß"
    ] * 3 + ["gr�"]


def test_handles_edge_case_records(spark):
    rows = [
        response("image", b"\x89PNG", "Content-Type: image/png"),
        response(
            "broken", b"not gzip", "Content-Type: text/html", "Content-Encoding: gzip"
        ),
        response("empty", b"", "Content-Type: text/html"),
        response("altered", b"<p>x", payload_digest=sha1(b"other")),
        response("long", b"<p>word " * 500_000, "Content-Type: text/html"),
        (response("null", b"")[0], None),
        ("WARC/1.1\r\nwarc-type: response", b"garbage"),
        ("WARC/1.1\r\nWARC-Type: request", b"GET / HTTP/1.1"),
        (None, b"HTTP/1.1 200 OK"),
    ]
    records = derived(spark, rows)
    assert {name for name, warc_type in records if warc_type == "conversion"} == {
        "empty",
        "altered",
        "long",
    }
    envelopes = {
        name: json.loads(row.block)
        for (name, warc_type), row in records.items()
        if warc_type == "metadata"
    }
    assert {
        name for name, envelope in envelopes.items() if "problem" in envelope["http"]
    } == {"image", "broken", "null", None}
    assert envelopes["altered"]["digests"]["payload_verified"] is False
    assert records["altered", "conversion"].source_payload_digest == sha1(b"other")
    assert records[None, "metadata"].source_payload_digest == sha1(b"garbage")
    assert records["long", "conversion"].block == b"\n".join([b"word"] * 500_000)
    assert (
        warc.derive_records(make_df(spark, RECORD_SCHEMA, rows[2:3] * 2)).count() == 4
    )
    assert derived(spark, []) == {}


@pytest.mark.parametrize(
    "opening", ["<script", "<a href='", "<!--", "<p a=", "<", "<title>", '<a href="//[']
)
def test_unclosed_markup_takes_linear_time(opening):
    assert parse_page("text" + opening * 200_000, "http://host.example/")[
        "text"
    ].startswith("text")


def test_out_of_range_numeric_entity_is_replaced():
    assert parse_page(f"a&#{'9' * 5000};b", "")["text"] == "a\N{REPLACEMENT CHARACTER}b"


def test_record_ids_are_name_based_uuids(spark):
    actual_id = spark.range(1).select(warc.record_id(lit("a"), lit("é"))).first()[0]
    assert actual_id == f"<{uuid.uuid5(uuid.NAMESPACE_URL, 'a é').urn}>"


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_files_round_trip_every_byte(spark, tmp_path, compression):
    edge_case_body = (
        bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\nContent-Length: 1\r\n\r\n"
    )
    rows = [
        response("bytes", edge_case_body),
        response("page", PAGE_HTML.encode()),
        ("WARC/1.1\r\nContent-Length: 0", b""),
    ]
    records = make_df(spark, RECORD_SCHEMA, rows)
    records = records.union(warc.derive_records(records).select("header", "block"))
    warc.write_records(records, str(tmp_path / "out"), compression)
    assert_rows_equal(
        warc.read_records(spark, str(tmp_path / "out")).drop("path"), records
    )


def test_reads_per_record_gzip_and_reports_truncated_files(
    spark, tmp_path, tmp_path_factory
):
    rows = [response("one", b"1"), response("two", b"2")]
    content = b"".join(
        gzip.compress(header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")
        for header, block in rows
    )
    (tmp_path / "whole.warc.gz").write_bytes(content)
    assert_rows_equal(warc.read_records(spark, str(tmp_path)).drop("path"), rows)
    output = str(tmp_path_factory.mktemp("derived") / "records")
    main(["archive_derivatives", "--tables", str(tmp_path), "--output", output])
    assert_rows_equal(
        spark.read.parquet(output).select("refers_to"),
        [("<urn:test:one>",), ("<urn:test:two>",)],
    )
    (tmp_path / "cut.warc.gz").write_bytes(content[:-30])
    with pytest.raises(Py4JJavaError, match="cut.warc.gz"):
        warc.read_records(spark, str(tmp_path)).collect()


def to_warc_bytes(rows) -> bytes:
    return b"".join(
        header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n" for header, block in rows
    )


@pytest.mark.parametrize(
    "name, damage",
    [
        ("cut.warc", lambda content: content[:-5]),
        ("cut-before-packing.warc.gz", lambda content: gzip.compress(content[:-5])),
        ("cut-after-packing", lambda content: gzip.compress(content)[:-30]),
        ("garbled", lambda content: gzip.compress(content)[:10] + b"\xff" * 50),
    ],
)
def test_corrupt_file_error_includes_filename(spark, tmp_path, name, damage):
    (tmp_path / name).write_bytes(
        damage(to_warc_bytes([response("one", b"1"), response("two", b"2")]))
    )
    with pytest.raises(PythonException, match=f"{name} is no whole web archive"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_streams_gzip_files_with_mixed_line_endings_in_blocks(spark, tmp_path):
    rng = random.Random(0)
    max_length_key = "spark.sql.sources.binaryFile.maxLength"
    bodies = (
        b"".join(rng.choices([b"\r", b"\n", b"\r\n", b"\r\n", b"\xff"], k=n))
        for n in range(600)
    )
    rows = [response(str(i), body) for i, body in enumerate(bodies)]
    (tmp_path / "by-record.warc.gz").write_bytes(
        b"".join(gzip.compress(to_warc_bytes([row])) for row in rows[20:])
    )
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    (tmp_path / "plain.warc").write_bytes(to_warc_bytes(rows[:1]))
    for i, row in enumerate(rows[1:20]):
        (tmp_path / f"{i}.warc.gz").write_bytes(gzip.compress(to_warc_bytes([row])))
    spark.conf.set(max_length_key, "1000")
    try:
        assert_rows_equal(warc.read_records(spark, str(tmp_path)).drop("path"), rows)
    finally:
        spark.conf.unset(max_length_key)
