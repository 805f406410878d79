"""WARC read and write tests. The pages are synthetic, and some archives are deliberately corrupted."""

import base64
import gzip
import hashlib
import io
import random
import zlib

import pytest

from skyledger.errors import SPARK_ERRORS
from skyledger.llm.queries import archived_pages
from skyledger.llm.warc import read_warc, write_warc
from skyledger.llm.warc_records import encode_record, read_records
from tests.comparison import assert_matches_crosscheck, assert_same_rows
from tests.llm.texts import generate_text, with_clashing_columns

TEXT_WITH_WARC_HEADERS = "\N{SNOWMAN}\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5
PAGES = [
    *(
        (n, f"http://hot.invalid/{n}", TEXT_WITH_WARC_HEADERS)
        for n in range(40, 10, -1)
    ),
    *(
        (n, "http://a.invalid/ \r\nInjected: \N{SNOWMAN}", "x" * (99 + n // 2))
        for n in range(4)
    ),
    (5, None, None),
    (6, "", ""),
    (7, "http://long.invalid/", generate_text(1, 400_000)),
]


def pages(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(
            3
        )
    )


def record(block, **headers):
    return encode_record({"WARC-Type": "resource", **headers}, block, 6)


def altered(member, old, new):
    return gzip.compress(gzip.decompress(member).replace(old, new))


@pytest.mark.parametrize("rows", [None, PAGES, []], ids=["recorded", "odd", "empty"])
def test_round_trip_matches_crosscheck_sql(
    spark, recorded_dir, tmp_path, no_broadcasts, rows
):
    if rows is not None:
        pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    assert_matches_crosscheck(
        spark, archived_pages, recorded_dir if rows is None else tmp_path
    )


def test_each_record_is_a_gzip_member_at_its_offset(spark, tmp_path):
    edge_cases = [
        (None, "http://b.invalid/", TEXT_WITH_WARC_HEADERS),
        *[(8, "http://c.invalid/", "y" * 200)] * 2,
    ]
    warc_dir = tmp_path / "with space"
    assert sum(
        row.records
        for row in write_warc(pages(spark, PAGES + edge_cases), warc_dir).collect()
    ) == len(PAGES + edge_cases)
    rows = read_warc(spark, str(warc_dir)).collect()
    responses = [
        (n, (html or "").encode())
        for n, _, html in PAGES + edge_cases
        if n is not None and n <= 11 and n != 3
    ]
    assert_same_rows(
        [(row.page_id, row.payload) for row in rows if row.record_type == "response"],
        responses,
    )
    for row in rows:
        member = (warc_dir / row.archive.rpartition("/")[2]).read_bytes()[row.offset :]
        text = zlib.decompressobj(31).decompress(member)
        assert (
            text.startswith(b"WARC/1.1\r\n")
            and row.record_id.encode() in text
            and "injected" not in row.headers
        )
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, PAGES), warc_dir)


def test_reader_reports_corrupt_records_and_continues():
    valid_record = record(b"sound")
    large_record = record(random.Random(1).randbytes(3_000_000))
    corrupt_records = {
        "block digest": altered(valid_record, b"sound", b"SOUND"),
        "payload digest": record(b"sound", **{"WARC-Payload-Digest": "sha256:00"}),
        "does not end": altered(valid_record, b"Length: 5", b"Length: 4"),
        "Content-Length": altered(valid_record, b"Length: 5", b"Length: -5"),
        "not a WARC": gzip.compress(b"plain text"),
        "incorrect data check": valid_record[:-8] + bytes(4) + valid_record[-4:],
    }
    archive = b"".join(
        [
            large_record,
            *(member + valid_record for member in corrupt_records.values()),
            valid_record[:-9],
        ]
    )
    first, *middle, last = read_records(io.BytesIO(archive))
    assert len(first.payload) == 3_000_000 and "ends inside" in last.error
    assert [rec.payload for rec in middle] == [None, b"sound"] * len(corrupt_records)
    assert all(reason in rec.error for reason, rec in zip(corrupt_records, middle[::2]))


def test_reads_records_from_other_warc_writers():
    digest = base64.b32encode(hashlib.sha1(b"hello").digest())
    header = b"WARC/1.0\r\nwarc-type: resource\r\nNote: two\r\n lines\r\nWARC-Block-Digest: sha1:%s\r\ncontent-length: 5"
    (parsed,) = read_records(
        io.BytesIO(gzip.compress(header % digest + b"\r\n\r\nhello\r\n\r\n"))
    )
    assert (parsed.payload, parsed.headers["note"]) == (b"hello", "two lines")


def test_corrupt_archive_returns_error_row_unless_strict(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(record(b"whole") + record(b"cut")[:30])
    assert [bool(row.error) for row in read_warc(spark, str(tmp_path)).collect()] == [
        False,
        True,
    ]
    with pytest.raises(SPARK_ERRORS, match="damaged at byte"):
        read_warc(spark, str(tmp_path), strict=True).collect()
