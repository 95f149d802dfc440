"""Tests for WARC files and derived records, verified with an independent parser. All captures are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib

import pytest

from tabwright.llm import web_content
from tabwright.llm.warc_derivatives import derive_records
from tabwright.llm.warc_files import read_warc, write_warc
from tabwright.llm.web_content import decode, decompress, parse_html
from tabwright.session import session_settings
from tabwright.sources.tables import create_small_dataframe
from tests.helpers import get_physical_plan, records, collect_tuples
from tests.llm.corpora import random_sentence, with_conflicting_columns

PAGE_HTML = (
    '<!DOCTYPE html><html><head><TITLE>Caf&eacute; &amp; bar</TITLE><style>p{}</style><script>x="</p>"</script></head>'
    '<body><!-- <p>hidden --><p title="a>b">Open <b>all</b>\n day.<br/>1 < 2 '
    "<A class=x HREF='/menu?a=1&amp;b'>Menü</a>"
)
EXPECTED_TEXT = "Café & bar\nOpen all day.\n1 < 2 Menü"
HTML_CONTENT_TYPE = "Content-Type: text/html"


def digest(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(name, block, *extra_headers, kind="response"):
    headers = [
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:test:{name}>",
        "WARC-Date: 2024-05-01T10:00:00Z",
        *extra_headers,
    ]
    headers += [
        f"WARC-Target-URI: http://example.com/{name}",
        f"WARC-Block-Digest: {digest(block)}",
    ]
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
    )


def response(name, body, *headers, payload=None):
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    return record(
        name,
        block,
        f"WARC-Payload-Digest: {digest(body if payload is None else payload)}",
    )


def parse_warc_records(archive):
    """Yield the headers and content block of each record, using only Content-Length to find record boundaries."""
    while archive := archive.lstrip(b"\r\n"):
        header_bytes, _, remaining = archive.partition(b"\r\n\r\n")
        version, *lines = header_bytes.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1"
        length = int(headers["Content-Length"])
        yield headers, remaining[:length]
        archive = remaining[length:]


def table(spark, raw_records):
    return with_conflicting_columns(
        create_small_dataframe(spark, [(raw,) for raw in raw_records], "record binary")
    )


def test_derived_records_reference_source_response_and_each_other(spark, folder):
    source = response(
        "a",
        PAGE_HTML.encode(),
        HTML_CONTENT_TYPE,
        "Set-Cookie: x=1",
        "Set-Cookie: y=2",
        "X-Folded: one\r\n two",
    )
    members = [record("info", b"software: test", kind="warcinfo"), source]
    (folder / "in.warc.gz").write_bytes(
        b"".join(gzip.compress(member + b"\r\n\r\n") for member in members)
    )
    derived_df = derive_records(read_warc(spark, str(folder / "in.warc.gz")))
    assert "Exchange" not in get_physical_plan(derived_df)
    write_warc(derived_df, str(folder / "out"), "warc_type")

    output_bytes = b"".join(
        file.read_bytes() for file in sorted((folder / "out").glob("*/*.gz"))
    )
    (conversion, text), (metadata, metadata_json) = parse_warc_records(
        gzip.decompress(output_bytes)
    )
    assert (conversion["WARC-Type"], metadata["WARC-Type"], text.decode()) == (
        "conversion",
        "metadata",
        EXPECTED_TEXT,
    )
    for headers, block, sibling_headers in (
        (conversion, text, metadata),
        (metadata, metadata_json, conversion),
    ):
        assert headers["WARC-Refers-To"] == "<urn:test:a>"
        assert (
            headers["WARC-Concurrent-To"]
            == sibling_headers["WARC-Record-ID"]
            != headers["WARC-Record-ID"]
        )
        assert headers["WARC-Block-Digest"] == digest(block)
        assert headers["WARC-Refers-To-Payload-Digest"] == digest(PAGE_HTML.encode())
        assert (headers["WARC-Target-URI"], headers["WARC-Date"]) == (
            "http://example.com/a",
            "2024-05-01T10:00:00Z",
        )
    parsed_metadata = json.loads(metadata_json)
    header_lines = [
        f"{header['name']}: {header['value']}"
        for header in parsed_metadata["warc_headers"]
    ]
    assert header_lines == source.partition(b"\r\n\r\n")[0].decode().split("\r\n")[1:]
    assert [header["value"] for header in parsed_metadata["http_headers"]] == [
        "text/html",
        "x=1",
        "y=2",
        "one two",
    ]
    assert (parsed_metadata["title"], parsed_metadata["links"]) == (
        "Café & bar",
        [{"url": "/menu?a=1&b", "text": "Menü"}],
    )


def test_each_response_type_gets_expected_status(spark):
    compressed = gzip.compress(PAGE_HTML.encode())
    long_text = random_sentence(0, 400_000)
    chunked = b"a\r\n%s\r\n%x;x=1\r\n%s\r\n0\r\n\r\n" % (
        compressed[:10],
        len(compressed) - 10,
        compressed[10:],
    )
    encoding_headers = ["Transfer-Encoding: chunked", "Content-Encoding: gzip"]
    cases = {
        response(
            0, chunked, HTML_CONTENT_TYPE, *encoding_headers, payload=compressed
        ): ("ok", True, EXPECTED_TEXT),
        response(
            1, PAGE_HTML.encode("latin-1"), f"{HTML_CONTENT_TYPE}; charset=ISO-8859-1"
        ): ("ok", True, EXPECTED_TEXT),
        response(2, b"a  <b>\xff", "content-type: text/plain; charset=nonsense"): (
            "ok",
            True,
            "a  <b>�",
        ),
        response(3, b""): ("ok", True, ""),
        response(4, long_text.encode(), HTML_CONTENT_TYPE): ("ok", True, long_text),
        response(5, b"changed", HTML_CONTENT_TYPE, payload=b"original"): (
            "ok",
            False,
            "changed",
        ),
        response(6, b"\x89PNG", "Content-Type: image/png"): ("not_text", True, None),
        response(7, compressed[:-20], HTML_CONTENT_TYPE, "Content-Encoding: gzip"): (
            "undecodable",
            True,
            None,
        ),
        response(8, PAGE_HTML.encode(), HTML_CONTENT_TYPE)[:-5]: (
            "truncated",
            False,
            None,
        ),
        record(9, b"example.com. 300 IN A 192.0.2.1"): ("not_http", True, None),
    }
    rows = records(
        derive_records(
            table(spark, [*cases, None, b"", b"WARC/1.0\r\nno length\r\n\r\n"])
        )
    )
    for i, (status, digests_match, text) in enumerate(cases.values()):
        rows_by_type = {
            row["warc_type"]: row
            for row in rows
            if row["refers_to"] == f"<urn:test:{i}>"
        }
        assert (
            rows_by_type["metadata"]["status"],
            rows_by_type["metadata"]["digests_match"],
        ) == (status, digests_match)
        converted = (
            [
                block.decode()
                for _, block in parse_warc_records(rows_by_type["conversion"]["record"])
            ]
            if len(rows_by_type) == 2
            else [None]
        )
        assert converted == [text]
    assert [
        (row["status"], row["record"]) for row in rows if row["refers_to"] is None
    ] == [("malformed", None)] * 3


def test_duplicate_responses_yield_identical_records_and_empty_input_yields_none(spark):
    rows = collect_tuples(
        derive_records(table(spark, [response("a", b"x", HTML_CONTENT_TYPE)] * 2))
    )
    assert (len(rows), len(set(rows))) == (4, 2)
    assert collect_tuples(derive_records(table(spark, []))) == []


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_write_read_round_trip_preserves_arbitrary_bytes(spark, folder, compression):
    nested_record = record("inner", b"x") + b"\r\n\r\n"
    raw_records = [
        record(i, block)
        for i, block in enumerate(
            [bytes(range(256)), nested_record * 3, b"", b"\r\n\r\n\r"] * 3
        )
    ]
    write_warc(
        table(spark, [None, *raw_records, None]).coalesce(2),
        str(folder / "out"),
        compression=compression,
    )
    assert sorted(
        row["record"] for row in records(read_warc(spark, str(folder / "out")))
    ) == sorted(raw_records)


def test_each_record_is_written_as_separate_gzip_member(spark, folder):
    raw_records = [
        record(i, block)
        for i, block in enumerate([b"short", bytes(17 * 2**20), b"", bytes(range(256))])
    ]
    write_warc(table(spark, raw_records).coalesce(1), f"{folder}/out/")
    (file,) = (folder / "out").glob("*.warc.gz")
    remaining, members = file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert [digest(member) for member in members if member] == [
        digest(raw + b"\r\n\r\n") for raw in raw_records
    ]
    assert [
        digest(row["record"]) for row in records(read_warc(spark, str(file)))
    ] == list(map(digest, raw_records))


def test_write_rejects_existing_directory_and_unknown_compression(spark, folder):
    write_warc(table(spark, []), str(folder / "out"))
    assert records(read_warc(spark, str(folder / "out"))) == []
    with pytest.raises(FileExistsError):
        write_warc(table(spark, []), str(folder / "out"))
    with pytest.raises(ValueError, match="bzip2"):
        write_warc(table(spark, []), str(folder / "other"), compression="bzip2")


def test_read_recovers_after_corrupt_record_in_split_file(spark, folder):
    raw_records = [record(i, random_sentence(i, 50).encode()) for i in range(200)]
    raw_records[20], raw_records[-1] = (
        raw_records[20].replace(b"Content-Length: ", b"Content-Length: 9"),
        raw_records[-1][:-30],
    )
    (folder / "in.warc").write_bytes(b"\r\n\r\n".join(raw_records))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        assert sorted(
            row["record"] for row in records(read_warc(spark, str(folder)))
        ) == sorted(raw_records)


def test_decompress_enforces_size_limit_and_decode_detects_charset(monkeypatch):
    monkeypatch.setattr(web_content, "LARGEST_BODY_BYTES", 1000)
    assert (
        decompress(zlib.compress(b"abc"), "deflate")
        == decompress(zlib.compress(b"abc")[2:-4], "deflate")
        == b"abc"
    )
    assert (
        decompress(gzip.compress(bytes(2000)), "gzip")
        is decompress(b"abc", "br")
        is None
    )
    assert decode("é".encode("utf-16"), "text/html; charset=ascii") == "é"
    assert decode(b"<meta charset='koi8-r'>\xc1", "text/html").endswith("а")


@pytest.mark.parametrize(
    "unit", ["<", "<a ", '<p "', "<!--", "<script ", "<a href=", '" ', "&#"]
)
def test_long_malformed_html_is_parsed_in_linear_time(unit):
    assert parse_html("start <a " + unit * 100_000)["text"].startswith("start")
