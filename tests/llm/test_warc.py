"""Tests for WARC I/O and derived records. All HTTP responses are synthetic."""

import base64
import gzip
import hashlib
import json
import random
import time
import zlib
from pathlib import Path

import pytest

from clippulse.llm.derivatives import extract_block_text, build_derivatives
from clippulse.llm.markup import parse_page
from clippulse.llm.warc import read_warc, write_warc
from clippulse.llm.warc_format import split_records
from tests.helpers import get_final_plan, to_sorted_rows
from tests.llm.corpus import random_text, records, with_clashing_columns

PAGE = """<!DOCTYPE html><html><head><TITLE>A &amp; B</TITLE><meta name=author content='Ann'>
<style>p {}</style><script>var end = "</p><a href='no'>";</script></head>
<body><!-- <p>hidden --><h1>Caf&eacute;</h1><p>One <b>bold</b>er
word, 1 < 2.<br/><a title="x > y" href="/next?a=1&amp;b=2">Next  page</a><img src=i.png alt=Pic>"""


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(block, kind="response", number=1, extra=""):
    header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{number}>\r\n"
        f"WARC-Date: 2024-01-01T00:00:00Z\r\nWARC-Target-URI: http://example.com/{number}\r\n"
        f"content-length: {len(block)}\r\n{extra}\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def http(body, *headers):
    lines = ["HTTP/1.1 200 OK", *(headers or ["Content-Type: text/html"]), "", ""]
    return "\r\n".join(lines).encode() + body


def parse_warc_record(data):
    """Assert that a record is well-formed and return its header fields and content block."""
    header, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    assert rest == block + b"\r\n\r\n" and fields["WARC-Block-Digest"] == sha1(block)
    return fields, block


@pytest.fixture
def derive(frame):
    def run(*sources):
        df = with_clashing_columns(
            frame("record binary", [(data,) for data in sources])
        )
        return records(
            build_derivatives(df).withColumn("text", extract_block_text("record"))
        )

    return run


def test_derived_records_are_linked_and_preserve_headers_and_digests(derive):
    payload = PAGE.encode()
    block = http(
        payload, "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b,", " folded"
    )
    extra = f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}\r\nX-Own: é\r\n"
    rows = derive(record(block, extra=extra))
    (meta_fields, meta_json), (text_fields, text) = (
        parse_warc_record(row["record"]) for row in rows
    )

    assert (
        text.decode() == rows[1]["text"] == "Café\nOne bolder\nword, 1 < 2.\nNext page"
    )
    assert [meta_fields["WARC-Type"], text_fields["WARC-Type"]] == [
        "metadata",
        "conversion",
    ]
    assert (
        meta_fields["WARC-Concurrent-To"]
        == text_fields["WARC-Record-ID"]
        != meta_fields["WARC-Record-ID"]
    )
    for fields in (meta_fields, text_fields):
        assert fields["WARC-Refers-To"] == "<urn:test:1>"
        assert fields["WARC-Target-URI"] == "http://example.com/1"
        assert fields["WARC-Source-Block-Digest"] == sha1(block)
        assert fields["WARC-Source-Payload-Digest"] in extra

    metadata = json.loads(meta_json)
    assert metadata["problem"] is None and len(metadata["warc_headers"]) == 7
    assert metadata["warc_headers"][-1] == ["X-Own", "é"]
    assert metadata["http"]["headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b, folded"],
    ]
    assert metadata["html"] == {
        "title": "A & B",
        "metas": [{"name": "author", "content": "Ann"}],
        "links": [
            {"tag": "a", "url": "/next?a=1&b=2", "text": "Next page"},
            {"tag": "img", "url": "i.png", "text": "Pic"},
        ],
    }


def test_http_bodies_are_decompressed_and_decoded(derive):
    content_type = "Content-Type: text/plain"
    gzipped = gzip.compress("é".encode())
    chunked = b"3;x=y\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:3],
        len(gzipped) - 3,
        gzipped[3:],
    )
    blocks = [
        http(
            chunked,
            content_type,
            "Transfer-Encoding: chunked",
            "Content-Encoding: gzip",
        ),
        http(
            zlib.compress("é".encode(), wbits=-15),
            content_type,
            "Content-Encoding: deflate",
        ),
        http("é".encode(), content_type, "Transfer-Encoding: chunked"),
        http(b"\xe9", f"{content_type}; charset=ISO-8859-1"),
        http("é".encode(), f"{content_type}; charset=nonsense"),
        http("é".encode("utf-16"), content_type),
        http(b'<meta charset="latin1">\xe9', "Server: none"),
    ]
    rows = derive(*map(record, blocks))
    assert [row["text"] for row in rows if row["warc_type"] == "conversion"] == [
        "é"
    ] * len(blocks)


def test_handles_malformed_and_unsupported_records(derive):
    rows = derive(
        None,
        record(http(b"cut off"))[:-8],
        record(b"GET / HTTP/1.1", "request"),
        record(http(b"\x89PNG", "Content-Type: image/png")),
        record(http(b"?", "Content-Type: text/html", "Content-Encoding: gzip")),
        record(http(b""), extra=f"WARC-Block-Digest: {sha1(b'other')}\r\n"),
    )
    assert [(row["warc_type"], row["problem"]) for row in rows] == [
        *[(None, "malformed record")] * 2,
        ("metadata", None),
        ("metadata", "undecodable body"),
        ("metadata", "digest mismatch"),
        ("conversion", "digest mismatch"),
    ]
    assert rows[-1]["text"] == "" and derive() == []


def test_large_page_conversion_is_complete_and_deterministic(derive):
    text = random_text(0, 300_000)
    rows = derive(*[record(http(f"<p>{text}".encode()))] * 2)
    assert rows[1]["text"] == text and rows[:2] == rows[2:]


@pytest.mark.parametrize(
    "unit", ["<", "<a ", '<a b="', "<!--", "<script>", "<p", "&", "&#9"]
)
def test_malformed_markup_parses_in_linear_time(unit):
    start_time = time.process_time()
    assert parse_page(f"start{unit * 100_000}{'9' * 5000}").text.startswith("start")
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("piece", [1, 7, 10_000])
def test_split_records_uses_content_length_and_recovers_from_corruption(piece):
    parts = [
        record(record(b"nested")),
        b"damage\r\n",
        record(b""),
        b"WARC/1.0\r\nA: b\r\n",
    ]
    parts += [record(b"last whole one"), record(b"cut off")[:-8]]
    data = b"".join(parts)
    actual = list(
        split_records(
            data[start : start + piece] for start in range(0, len(data), piece)
        )
    )
    assert [part for _, part in actual] == parts
    assert all(data.startswith(part, offset) for offset, part in actual)


def test_warc_round_trip_preserves_arbitrary_bytes(spark, frame, tmp_path):
    rng = random.Random(0)
    blocks = [
        *(rng.randbytes(3000) for _ in range(50)),
        b"\r\r\n\r\n\r",
        bytes(2**24 + 1),
    ]
    rows = [(record(block, number=n),) for n, block in enumerate(blocks)]
    write_warc(frame("record binary", [*rows, (None,)]), str(tmp_path / "crawl"))
    files = list(Path(tmp_path, "crawl").glob("*.warc.gz"))
    uncompressed_size = sum(len(gzip.decompress(file.read_bytes())) for file in files)
    assert uncompressed_size == sum(len(data) for (data,) in rows)
    assert (zlib.decompressobj(31).decompress(files[0].read_bytes()),) in rows

    Path(tmp_path, "crawl", "plain.warc").write_bytes(rows[0][0] + rows[1][0])
    warc_df = read_warc(spark, str(tmp_path / "crawl"))
    assert to_sorted_rows(warc_df.select("record")) == sorted(rows + rows[:2])
    assert "Exchange" not in get_final_plan(build_derivatives(warc_df))


def test_empty_crawl_round_trip(spark, frame, tmp_path):
    write_warc(frame("record binary", []), str(tmp_path / "crawl"))
    assert read_warc(spark, str(tmp_path / "crawl")).collect() == []
