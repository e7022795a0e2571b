"""Tests for WARC records, file I/O and derivatives. All pages, URLs and corrupt records are synthetic."""

import gzip
import json

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from larder.llm.html_text import parse_page
from larder.llm.warc import (
    Message,
    digest,
    digest_matches,
    format_record,
    read_warc,
    write_warc,
)
from larder.llm.warc_derivatives import build_derivatives

SAMPLE_HTML = """<!DOCTYPE html><html><head><meta charset="utf-8"><title>Caf&eacute;</title><style>p{}</style>
<script>var t="</p>";</script></head><body><!-- <p>no</p> --><h1>Menu</h1><P title="a>b">Soup  &amp;
<b>br</b>ead, 1 < 2<br><a href='/m?a=1&amp;b=2'>More <i>here</i></a><img src=x.png></body>"""


def response(name, payload, *headers, payload_digest=None):
    block = "\r\n".join(("HTTP/1.1 200 OK", *headers, "", "")).encode() + payload
    fields = [
        ("WARC-Type", "response"),
        ("WARC-Record-ID", f"<urn:test:{name}>"),
        ("WARC-Date", "2024-05-06T07:08:09Z"),
        ("WARC-Target-URI", f"https://example.com/{name}"),
        ("WARC-Payload-Digest", payload_digest or digest(payload)),
        ("WARC-Block-Digest", digest(block)),
    ]
    return format_record(fields, block)


def records(spark, raw_records):
    df = spark.createDataFrame([(record,) for record in raw_records], "record binary")
    return df.withColumns(dict.fromkeys(("problem", "warc_type"), F.lit("x")))


def test_parse_page_extracts_visible_text_metadata_and_links():
    page = parse_page(SAMPLE_HTML)
    assert (page.title, page.metas) == ("Café", [{"charset": "utf-8"}])
    assert page.text == "Menu\nSoup & bread, 1 < 2\nMore here"
    assert page.links == [
        {"path": "A@/href", "url": "/m?a=1&b=2", "text": "More here"},
        {"path": "IMG@/src", "url": "x.png"},
    ]


@pytest.mark.parametrize(
    "opening", ["<a ", "<script>", "<!--", '<a b="', "<a =", "<title ", "<"]
)
def test_unclosed_markup_parses_in_linear_time(opening):
    assert parse_page("shown" + opening * 200_000).text.startswith("shown")


def test_derivatives_reference_source_response_and_preserve_headers_and_digests(spark):
    source = response(
        "a",
        SAMPLE_HTML.encode(),
        "Content-Type: text/html",
        "Set-Cookie: a=1",
        "Set-Cookie: b=2,\r\n c=3",
    )
    rows = build_derivatives(records(spark, [source])).orderBy("warc_type").collect()
    conversion, metadata = (Message.parse(row.record) for row in rows)
    for row, record in zip(rows, (conversion, metadata)):
        header = record.by_name()
        assert header["warc-refers-to"] == row.refers_to == "<urn:test:a>"
        assert header["warc-target-uri"] == row.target_uri == "https://example.com/a"
        assert header["warc-block-digest"] == row.block_digest == digest(record.body)
        assert (int(header["content-length"]), row.source_digest) == (
            len(record.body),
            digest(SAMPLE_HTML.encode()),
        )
    assert (
        metadata.by_name()["warc-concurrent-to"]
        == rows[0].record_id
        != rows[1].record_id
    )
    assert conversion.body.decode() == parse_page(SAMPLE_HTML).text
    parsed_metadata = json.loads(metadata.body)
    assert (
        list(map(tuple, parsed_metadata["WARC-Header-Metadata"]))
        == Message.parse(source).fields
    )
    assert parsed_metadata["HTTP-Response-Metadata"]["Headers"][1:] == [
        ["Set-Cookie", "a=1"],
        ["Set-Cookie", "b=2, c=3"],
    ]
    assert (
        parsed_metadata["Block-Digest-Valid"]
        is parsed_metadata["Payload-Digest-Valid"]
        is True
    )


def test_payloads_are_decompressed_and_decoded_according_to_headers(spark):
    compressed = gzip.compress("<p>é</p>".encode())
    chunked = b"5;x=y\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    sources = [
        response("a", chunked, "Transfer-Encoding: chunked", "Content-Encoding: gzip"),
        response("b", b"\xe9", "Content-Type: text/plain; charset=ISO-8859-1"),
        response(
            "c", b"<meta charset='windows-1252'>\xe9", "Transfer-Encoding: chunked"
        ),
        response("d", "\ufeffé".encode(), "Content-Type: text/html; charset=nonsense"),
    ]
    conversions = (
        build_derivatives(records(spark, sources))
        .filter("warc_type = 'conversion'")
        .collect()
    )
    assert [Message.parse(row.record).body.decode() for row in conversions] == ["é"] * 4


def test_derivatives_handle_edge_case_records(spark):
    empty = response("empty", b"")
    long = response("long", b"<p>word" * 300_000)
    request = format_record(
        [("WARC-Type", "request"), ("WARC-Record-ID", "<urn:test:r>")], b"GET /"
    )
    image = response(
        "image", b"\x89PNG", "Content-Type: image/png", payload_digest="sha1:AAAA"
    )
    sources = [None, b"junk", empty[:-3], request, empty, empty, long, image]
    sources.append(response("bad", b"not packed", "Content-Encoding: gzip"))
    rows = build_derivatives(records(spark, sources)).collect()
    assert sorted(
        (row.refers_to or "", row.warc_type or "", row.problem is not None)
        for row in rows
    ) == [
        *[("", "", True)] * 3,
        ("<urn:test:bad>", "metadata", True),
        *[("<urn:test:empty>", "conversion", False)] * 2,
        *[("<urn:test:empty>", "metadata", False)] * 2,
        ("<urn:test:image>", "metadata", False),
        ("<urn:test:long>", "conversion", False),
        ("<urn:test:long>", "metadata", False),
    ]
    assert len({row.record for row in rows if row.refers_to == "<urn:test:empty>"}) == 2
    assert (digest_matches("sha1:AAAA", b""), digest_matches("crc:1", b"")) == (
        False,
        None,
    )
    assert build_derivatives(records(spark, [])).count() == 0


def test_files_round_trip_and_truncated_file_raises(spark, tiny_shards, tmp_path):
    sources = [
        response(n, bytes(range(256)) * n + b"\r\n\r\nWARC/1.1\r\n") for n in range(20)
    ]
    write_warc(records(spark, [*sources, None]).repartition(2), str(tmp_path / "out"))
    assert sorted(
        row.record for row in read_warc(spark, str(tmp_path / "out")).collect()
    ) == sorted(sources)
    (tmp_path / "cut.warc").write_bytes(sources[0] + b"\r\n\r\n" + sources[1][:-9])
    with pytest.raises(PythonException, match="cut.warc ends inside a record"):
        read_warc(spark, str(tmp_path / "cut.warc")).collect()
