"""Round-trip tests for WARC archives. All pages and corrupt files are synthetic."""

import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest

from corkboard.llm import warc
from corkboard.llm.warc_format import build_gzip_record, parse_records
from tests.llm.samples import records
from tests.support import make_df

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 3, 4, 12, tzinfo=UTC)


def members(data: bytes) -> list[bytes]:
    decompressed = []
    while data:
        decompressor = zlib.decompressobj(31)
        decompressed.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return decompressed


def round_trip(spark, pages_df, path, **options) -> list[dict]:
    warc.write_archives(warc.pages_to_captures(pages_df, NOON), str(path), **options)
    stored_df = warc.read_archives(spark, str(path))
    return records(warc.resolve_revisits(stored_df, "payload"), "page_id")


def test_duplicate_payloads_become_revisits_of_first_capture(spark, tmp_path, salting):
    at_limit, below_limit = "é" * 50, "x" * 99
    embedded_headers = "\0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9
    bodies = [
        at_limit,
        below_limit,
        embedded_headers,
        None,
        "",
        at_limit,
        below_limit,
        embedded_headers,
        at_limit,
        "y" * 3_000_000,
    ]
    rows = [(n, f"http://site.example/{n}", html) for n, html in enumerate(bodies)]
    actual = round_trip(
        spark,
        make_df(spark, rows[::-1], PAGES_SCHEMA),
        tmp_path / "out",
        records_per_file=2,
    )
    assert [row["payload"] for row in actual] == [
        (html or "").encode() for html in bodies
    ]
    revisits = [row for row in actual if row["record_type"] == "revisit"]
    revisit_targets = {row["page_id"]: row["refers_to"] for row in revisits}
    assert (
        revisit_targets == {5: 0, 7: 2, 8: 0}
        and sum(row["refers_to"] is None for row in actual) == 7
    )
    assert all(
        row["refers_to_id"] == actual[row["refers_to"]]["record_id"] for row in revisits
    )
    assert len({row["record_id"] for row in actual}) == len(actual)

    written = [
        member
        for file in tmp_path.glob("out/*.warc.gz")
        for member in members(file.read_bytes())
    ]
    assert (
        len(written) == len(rows)
        and sum(at_limit.encode() in member for member in written) == 1
    )
    for record in written:
        header, _, rest = record.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2024-03-04T12:00:00Z")
        assert rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert (
            fields["WARC-Block-Digest"]
            == f"sha256:{hashlib.sha256(rest[:-4]).hexdigest()}"
        )


def test_handles_edge_case_rows(spark, tmp_path):
    html = "h" * 200
    rows = [(None, None, html, 0, 0), *[(3, "http://é\r\nPage-ID: 9", html, 0, 0)] * 2]
    pages_df = make_df(spark, rows, f"{PAGES_SCHEMA}, payload int, row int")
    actual = round_trip(spark, pages_df, tmp_path / "odd")
    assert [row["url"] for row in actual] == [
        *["http://%C3%A9%0D%0APage-ID: 9"] * 2,
        "about:blank",
    ]
    record_types = {
        (row["page_id"], row["record_type"], row["refers_to"]) for row in actual
    }
    assert record_types == {
        (3, "response", None),
        (3, "revisit", 3),
        (None, "revisit", 3),
    }
    assert round_trip(spark, make_df(spark, [], PAGES_SCHEMA), tmp_path / "empty") == []


def make_external_warc_record(
    record_type: str, day: int, block: bytes, digest: str = "sha1:ABC"
) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Date: 2020-01-0{day}T00:00:00Z\r\n"
        f"WARC-Target-URI:\r\n http://old.example/{day}\r\nWARC-Payload-Digest: {digest}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_deduplicates_payloads_in_external_archives(spark, tmp_path):
    header = b"HTTP/1.0 200 OK\r\n\r\n"
    payload = bytes(range(256))
    source = tmp_path / "old"
    source.mkdir()
    first = make_external_warc_record(
        "warcinfo", 1, b"by hand"
    ) + make_external_warc_record("response", 2, header + payload)
    second = make_external_warc_record(
        "response", 1, header + payload
    ) + make_external_warc_record("revisit", 3, header)
    (source / "a.warc").write_bytes(first)
    (source / "b.warc.gz").write_bytes(gzip.compress(second))
    warc.deduplicate_archives(spark, str(source), str(tmp_path / "new"))
    actual = records(warc.read_archives(spark, str(tmp_path / "new")), "url")
    assert [(row["url"][-1], row["record_type"], row["payload"]) for row in actual] == [
        ("1", "response", payload),
        ("2", "revisit", None),
        ("3", "revisit", None),
    ]

    (source / "c.warc").write_bytes(
        make_external_warc_record("revisit", 4, header, "sha1:LOST")
    )
    with pytest.raises(ValueError, match="1 revisits"):
        warc.deduplicate_archives(spark, str(source), str(tmp_path / "never"))


def test_large_record_ends_in_zero_byte_and_corrupt_records_raise():
    record = build_gzip_record({"WARC-Type": "response"}, b"x" * 2**24)
    assert record[-1] == 0 and [len(block) for _, block in parse_records(record)] == [
        2**24
    ]
    for corrupt_record in (
        make_external_warc_record("response", 1, b"whole block")[:-8],
        b"<html>\r\n",
    ):
        with pytest.raises(ValueError):
            list(parse_records(corrupt_record))
