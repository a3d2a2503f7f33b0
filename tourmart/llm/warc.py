"""Read and write web pages as WARC 1.1 archives.

Each record is a separate gzip member, so an index can address it by offset. I/O goes through
Spark's built-in sources and sinks, so it works on any supported file system and tolerates task
failures. Output files keep their Spark-generated names.
"""

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    sha1,
    struct,
    unix_seconds,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tourmart.llm.batches import apply_arrow_udf, limit_arrow_batch_size
from tourmart.llm.documents import join_annotations, row_keys
from tourmart.operators.joins import lookup_join
from tourmart.operators.sizing import repartition_small_input
from tourmart.sources.scratch import materialize

MIN_REVISIT_BYTES = 1000
RECORDS_PER_FILE = 2000

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_NO_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_GZIP_LEVEL = 3
_INFLATE_BYTES = 16 << 10
_RECORDS_PER_BATCH = 256

_RECORD_SCHEMA = """
    page_id bigint, record_type string, url string, captured_at timestamp, payload_bytes bigint,
    payload_digest string, refers_to bigint, archive string, offset bigint, length bigint,
    payload binary
"""


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    id becomes a response record and the rest become revisit records. Null ids rank lowest, and rows
    tied for the largest id are all responses. Null html defaults to an empty payload, a null url to
    ``about:blank``, and a missing timestamp to the Unix epoch. Readers load a whole file into
    memory, so size ``records_per_file`` accordingly.
    """
    seconds = lit(None) if captured_at is None else unix_seconds(captured_at)
    capture = struct(
        col("page_id").cast("bigint").alias("page_id"),
        coalesce(make_valid_utf8("url"), lit(_NO_URL)).alias("url"),
        coalesce(seconds, lit(0)).alias("seconds"),
    )
    payload = coalesce("html", lit("")).cast("binary")
    captures = repartition_small_input(
        pages.select(capture.alias("capture"), payload.alias("payload"))
    )

    keys = row_keys("capture.page_id", "payload")
    large_captures = captures.where(octet_length("payload") >= min_revisit_bytes)
    digests = materialize(
        large_captures.select(*keys, "capture", sha1("payload").alias("sha1")),
        "payloads",
    )
    originals = digests.groupBy("sha1", "text_key").agg(
        F.max("capture").alias("note"), count("*").alias("n")
    )
    originals = materialize(originals.where(col("n") > 1), "repeated-payloads")
    revisits = lookup_join(digests, originals, ["sha1", "text_key"]).where(
        ~col("capture.page_id").eqNullSafe(col("note.page_id"))
    )
    revisits = materialize(
        revisits.select("row_key", "text_key", "note").distinct(), "revisits"
    )

    member = apply_arrow_udf(
        _build_gzip_members, "binary", "payload", "capture", "original"
    )
    (
        join_annotations(captures, revisits, "original", keys)
        .select(member.cast("string"))
        .write.option("maxRecordsPerFile", records_per_file)
        .text(path, compression="none", lineSep="\0")
    )


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read response and revisit records from a directory of archives gzipped per record.

    For responses, ``payload_bytes`` and ``payload_digest`` (hex SHA-1) are computed from the
    payload. For revisits, they come from the headers and describe the full payload, and
    ``refers_to`` is the id of the page that stores it. ``archive``, ``offset`` and ``length``
    locate the record. ``payload`` is null for revisits, and for all rows if ``payloads`` is false.
    A corrupt archive fails the job.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for archive, content in zip(batch["path"].to_pylist(), batch["content"]):
                for offset, length, record in _decompress_members(
                    memoryview(content.as_buffer())
                ):
                    if row := _parse_record(record, payloads):
                        rows.append(
                            row
                            | {"archive": archive, "offset": offset, "length": length}
                        )
                    if len(rows) == _RECORDS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows = []
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    limit_arrow_batch_size(spark)
    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(parse_archives, schema)


def _build_gzip_members(*columns: pa.Array) -> list[bytes]:
    """Gzip each record and strip the final zero byte, which the sink restores as its separator.

    That byte is the most significant byte of the uncompressed size. It can be nonzero for records
    of 16 MB or more, in which case an empty gzip member is appended first.
    """
    members = []
    for fields in zip(*(column.to_pylist() for column in columns)):
        member = gzip.compress(_record(*fields), _GZIP_LEVEL, mtime=0)
        members.append(
            (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
        )
    return members


def _record(payload: bytes, capture: dict, original: dict | None) -> bytes:
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    record_id, url, date = _capture_header_values(capture, digest)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": url,
        "WARC-Date": date,
        "WARC-Payload-Digest": digest,
        "Page-ID": capture["page_id"],
    }
    if original:
        names = "WARC-Refers-To", "WARC-Refers-To-Target-URI", "WARC-Refers-To-Date"
        headers |= dict(zip(names, _capture_header_values(original, digest)))
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "Refers-To-Page-ID": original["page_id"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", headers) + block + _BLANK_LINE


def _capture_header_values(capture: dict, digest: str) -> tuple[str, str, str]:
    """Return a capture's record id, URL and date as header values. The id is deterministic."""
    url = quote(capture["url"], safe=_URL_PUNCTUATION)
    date = (
        (_EPOCH + timedelta(seconds=capture["seconds"]))
        .isoformat()
        .replace("+00:00", "Z")
    )
    record_uuid = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{capture['page_id']} {url} {date} {digest}"
    )
    return f"<{record_uuid.urn}>", url, date


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _decompress_members(content: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed bytes of each gzip member."""
    end = 0
    while end < len(content):
        start = end
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        chunks = []
        while not decompressor.eof:
            if end == len(content):
                raise ValueError(
                    f"The archive ends inside the record at offset {start}"
                )
            chunk = content[end : end + _INFLATE_BYTES]
            chunks.append(decompressor.decompress(chunk))
            end += len(chunk) - len(decompressor.unused_data)
        yield start, end - start, b"".join(chunks)


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_record(record: bytes, include_payload: bool) -> dict | None:
    headers, body = _split_headers(record)
    record_type = headers.get("warc-type")
    if record_type not in ("response", "revisit"):
        return None
    http_headers, payload = _split_headers(body[: int(headers["content-length"])])
    if record_type == "response":
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    else:
        algorithm, _, encoded_digest = headers.get("warc-payload-digest", "").partition(
            ":"
        )
        size = _parse_optional_int(http_headers.get("content-length"))
        digest = base64.b32decode(encoded_digest).hex() if algorithm == "sha1" else None
    return {
        "page_id": _parse_optional_int(headers.get("page-id")),
        "record_type": record_type,
        "url": headers["warc-target-uri"],
        "captured_at": datetime.fromisoformat(
            headers["warc-date"].replace("Z", "+00:00")
        ),
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": _parse_optional_int(headers.get("refers-to-page-id")),
        "payload": payload if include_payload and record_type == "response" else None,
    }


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
