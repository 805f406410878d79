"""Write and read web pages as WARC archives. Each task writes one archive or reads whole archives sequentially."""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.arrays import text_slices
from skyledger.llm.storage import create_output_folder, new_file, open_file
from skyledger.llm.warc_records import digest_label, encode_record, read_records
from skyledger.operators.joins import lookup_join
from skyledger.workspace import materialize

MIN_REVISIT_BYTES = 100
COMPRESSION_LEVEL = 3

_RECORD_SCHEMA = "archive string, offset bigint, headers map<string, string>, http_headers string, payload binary, error string"
_BATCH_BYTES = 4 * 1024 * 1024
_BATCH_RECORDS = 2000

# WARC profile URI for a revisit record whose payload is identical to that of the referenced record.
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to archives in the new or empty folder ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID becomes a response record
    and the rest become revisit records that reference it. Returns each ``archive`` with its count of ``records``.

    Null HTML is written as an empty payload, and long HTML is never truncated. A null URL becomes ``about:blank``.
    A null ID sorts last and is omitted from the record, and ties on ID are broken by the lowest URL. Rows identical
    in all three columns produce duplicate records. Extra columns are ignored. Empty input produces no archives.
    """
    uri = create_output_folder(pages.sparkSession, path).uri
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    page = F.expr(
        "struct(page_id IS NULL AS unnamed, page_id, nvl(url, 'about:blank') AS url)"
    )
    hashed = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    digest_counts = (
        hashed.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
    )
    duplicate_digests = materialize(digest_counts.where("copies > 1"))
    joined = lookup_join(
        hashed, duplicate_digests, ["digest"], ["page"], "left", counted_in="copies"
    )

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[part].to_pylist()
            for batch in batches
            for part in text_slices(batch["payload"], _BATCH_BYTES)
        )
        members = (
            _encode_page_record(date, compression_level, **row)
            for row in chain.from_iterable(slices)
        )
        if first_member := next(members, None):
            archive = f"{uri}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
            with new_file(archive) as file:
                record_count = sum(
                    1 for _ in map(file.write, chain([first_member], members))
                )
            yield pa.record_batch({"archive": [archive], "records": [record_count]})

    return materialize(
        joined.drop("copies").mapInArrow(
            write_archive, "archive string, records bigint"
        )
    )


def read_warc(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read the ``*.warc.gz`` files under ``path`` into one row per record, verifying digests.

    Each row has ``archive``, ``offset``, ``headers`` (keyed by lowercase name), ``http_headers`` and ``payload``,
    plus ``record_type``, ``record_id``, ``refers_to``, ``url`` and ``page_id`` extracted from the headers. Revisit
    records have an empty payload. A corrupt record produces a row with ``error`` set, or fails the job if ``strict``.
    The result is empty if there are no archives.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            with open_file(archive) as file:
                for record in read_records(file):
                    if strict and record.error:
                        raise ValueError(
                            f"{archive} is damaged at byte {record.offset}: {record.error}"
                        )
                    rows.append((archive, *record))
                    buffered_bytes += len(record.payload or b"")
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                        yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    archives = spark.read.load(
        path, format="binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    records = archives.select("path").mapInArrow(read_archives, schema)
    headers = F.col("headers")
    return records.withColumns(
        {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "refers_to": headers["warc-refers-to"],
            "url": headers["warc-target-uri"],
            "page_id": headers["page-id"].try_cast("bigint"),
        }
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record each revisit references (null for other records)."""
    records = materialize(records)
    originals = records.where("record_type != 'revisit'").groupBy(
        F.col("record_id").alias("refers_to")
    )
    originals = originals.agg(F.any_value(F.struct(*columns)).alias("original"))
    is_revisit = (
        F.col("record_type").eqNullSafe("revisit") & F.col("refers_to").isNotNull()
    )
    revisits = lookup_join(
        records.where(is_revisit), originals, ["refers_to"], ["record_id"], "left"
    )
    return revisits.unionByName(records.where(~is_revisit), allowMissingColumns=True)


def _record_id(page: dict, digest: bytes) -> str:
    name = f"{page['page_id']} {page['url']} {digest.hex()}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _encode_page_record(
    date: str,
    level: int,
    page: dict,
    payload: bytes,
    digest: bytes,
    original: dict | None,
) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=punctuation),
        "WARC-Payload-Digest": digest_label(digest),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = page["page_id"]
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original in (None, page):
        return encode_record(headers, http_head + payload, level)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _SAME_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original, digest),
        "WARC-Refers-To-Target-URI": quote(original["url"], safe=punctuation),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(headers | revisit_headers, http_head, level)
