"""Tests for lossless WARC normalisation and random access to individual records."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.support import generate_text, sha256, table
from tests.support import CLOCK, assert_same_rows, collect_records, values
from wardlake.llm import warc, warc_files
from wardlake.sources.folder import Folder

PAGES_SCHEMA = "page_id long, url string, html string"


def record(record_number: int, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id:\r\n <urn:made-up:{record_number}>\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def round_trip(spark, tmp_path, rows, **options):
    folder = Folder(spark, str(tmp_path / "a folder"))
    archives = warc.write_archives(
        table(spark, rows, PAGES_SCHEMA), folder / "whole", CLOCK, **options
    )
    warc.normalise_archives(archives, folder / "indexed")
    return warc.read_records(folder / "indexed")


def test_normalise_preserves_bytes_and_writes_one_gzip_member_per_record(
    spark, tmp_path
):
    blocks = [b"", record(9, b"nested"), bytes(range(256)) * 9000]
    original_records = [
        record(record_number, block) for record_number, block in enumerate(blocks)
    ]
    warc_bytes = b"".join(original_records)
    source = tmp_path / "in"
    target = Folder(spark, str(tmp_path / "out"))
    source.mkdir()
    (source / "one.warc.gz").write_bytes(gzip.compress(warc_bytes))
    (source / "cut.warc.gz").write_bytes(
        gzip.compress(warc_bytes[:150]) + gzip.compress(warc_bytes[150:])
    )
    (source / "plain.warc").write_bytes(warc_bytes)

    for _ in range(2):
        summary_df = warc.normalise_archives(
            warc.list_archives(Folder(spark, str(source))), target
        )
    assert values(summary_df, "records") == [(3,)] * 3
    index = collect_records(warc.read_index(target))
    assert len(index) == 9
    for entry in index:
        compressed = Path(target.path, entry["archive"]).read_bytes()
        member = compressed[entry["offset"] : entry["offset"] + entry["length"]]
        assert gzip.decompress(compressed) == warc_bytes
        assert gzip.decompress(member) == original_records[int(entry["record_id"][-2])]

    selected_df = warc.read_index(target).filter(
        F.col("record_id") == "<urn:made-up:1>"
    )
    assert (
        values(warc.read_records(target, selected_df), "payload")
        == [(record(9, b"nested"),)] * 3
    )


# Intentionally corrupt archives.
@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(record(1, b"abc"))[:-12],
        record(1, b"abc")[:-6],
        b"WARC/1.0\r\n\r\n",
        b"junk",
    ],
)
def test_corrupt_archive_leaves_no_output(tmp_path, content):
    (tmp_path / "bad").write_bytes(content)
    with pytest.raises(warc_files.CORRUPTION_ERRORS):
        warc_files.normalise_file(str(tmp_path / "bad"), str(tmp_path / "out"), level=1)
    assert [file.name for file in tmp_path.iterdir()] == ["bad"]


def test_job_error_identifies_corrupt_archive(spark, tmp_path):
    (tmp_path / "bad.warc").write_bytes(b"junk")
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(PythonException, match="bad.warc is damaged"):
        warc.normalise_archives(warc.list_archives(folder), folder / "out")


def test_only_large_duplicate_payloads_become_revisit_records(spark, tmp_path):
    large = "é" * 50
    small = "x" * 99
    long = generate_text(400_000, 1) + "\r\n\r\nWARC/1.1\r\n"
    pages = [
        (3, large, None),
        (3, large, None),
        (5, large, 3),
        (None, large, 3),
        (8, long, None),
    ]
    pages += [(1, small, None), (2, small, None), (6, None, None), (7, "", None)]
    rows = [(page_id, "http://made.up/a b\r\nX: y", html) for page_id, html, _ in pages]
    records_df = round_trip(spark, tmp_path, [*rows, (9, None, "")], archive_bytes=600)

    expected = [
        (
            page_id,
            len((html or "").encode()),
            sha256(html or ""),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, html, refers_to in [*pages, (9, "", None)]
    ]
    assert_same_rows(values(warc.build_page_inventory(records_df)), expected)
    target_uris_df = records_df.select(F.col("fields")["warc-target-uri"]).distinct()
    assert values(target_uris_df) == [
        ("about:blank",),
        ("http://made.up/a%20b%0D%0AX:%20y",),
    ]
    assert (
        values(records_df.filter("fields['warc-type'] = 'revisit'"), "payload")
        == [(b"",)] * 2
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert warc.build_page_inventory(round_trip(spark, tmp_path, [])).isEmpty()
