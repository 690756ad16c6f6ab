"""Write and read WARC 1.1 archives (ISO 28500), with one gzip member per record.

Tasks stream files directly to and from shared storage. Each task attempt writes to unique file names, and an
archive is committed only once the manifest lists it, so executor failures cause no partial or duplicate records.
"""

import gzip
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from hashlib import sha1
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bookwright.llm.arrays import split_batches
from bookwright.llm.frames import (
    map_batches,
    split_by_membership,
    store,
    with_group_aggregates,
)

# Constants defined by the WARC specification.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http;msgtype=response"
_BLANK_LINE = b"\r\n\r\n"

_UNKNOWN_URL = "about:blank"
_READ_CHUNK_BYTES = 1 << 15
_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    crawled_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Archive each row's ``html`` with its ``page_id`` and ``url`` in a new directory, and return the manifest.

    The manifest is written to the ``manifest`` subdirectory and lists each file's ``path``, ``records`` and ``bytes``.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the earliest capture of the smallest
    ``page_id`` (nulls last) becomes the response record, and all other rows, including its exact duplicates, become
    revisit records. Null HTML is written as an empty payload and a null URL as ``about:blank``. The record date is
    the ``fetched_at`` timestamp if present, otherwise ``crawled_at``. Other columns are ignored, and empty input
    produces no archive.
    """
    fetched_at = (
        F.col("fetched_at")
        if dict(pages.dtypes).get("fetched_at") == "timestamp"
        else F.lit(None)
    )
    captures = pages.select(
        "page_id",
        F.coalesce(F.nullif("url", F.lit("")), F.lit(_UNKNOWN_URL)).alias("url"),
        F.coalesce(fetched_at, F.lit(crawled_at)).alias("captured_at"),
        F.expr("binary(coalesce(html, '')) AS payload"),
    ).withColumn(
        "key",
        F.expr("concat_ws(':', page_id, hex(xxhash64(url, captured_at, payload)))"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_capture_record(row, output_dir)
            for batch in split_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        for first_record in records:
            path = f"{output_dir}/{uuid4().hex}.warc.gz"
            count, size = _write_file(
                path, chain([first_record], records), crawled_at, archive_bytes
            )
            yield pa.record_batch({"path": [path], "records": [count], "bytes": [size]})

    manifest = map_batches(
        _with_original_captures(captures, min_revisit_bytes),
        write_partition,
        "path string, records long, bytes long",
    )
    manifest.write.parquet(f"{output_dir}/manifest")
    return pages.sparkSession.read.schema(manifest.schema).parquet(
        f"{output_dir}/manifest"
    )


def read_archives(manifest: DataFrame) -> DataFrame:
    """Read the response and revisit records from each ``path`` in the manifest, using one task per file.

    Each row contains the record's ``record_id``, ``record_type``, ``refers_to``, ``page_id`` as a string, ``url``,
    ``captured_at``, ``payload_digest`` (base32 SHA-1) and ``payload`` (null for revisits), plus its ``path``,
    ``offset`` and ``length`` for random access. A truncated file or a digest mismatch raises an error.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for row in _read_file(path):
                rows.append(row)
                buffered_bytes += len(row["payload"] or b"") + row["length"]
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    paths = manifest.select("path")
    return paths.repartitionByRange(max(paths.count(), 1), "path").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _with_original_captures(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` capture for large duplicate payloads, and ``repeat``, the row number within each key.

    The key includes the URL and capture time, so a frequently fetched page does not cause partition skew.
    """
    capture_sql = (
        "struct(page_id IS NULL AS unnamed, page_id, captured_at, url, key) AS capture"
    )
    # Deduplicate on SHA-256 because SHA-1, used in the WARC headers, has known collisions.
    digests = store(
        captures.selectExpr("unhex(sha2(payload, 256)) AS digest", capture_sql),
        "digests",
    )
    groups = with_group_aggregates(
        digests, ["digest"], ["capture"], original="min(capture)", size="count(*)"
    )
    originals = store(
        groups.where("size > 1").select("capture.key", "original").distinct(),
        "originals",
    )
    duplicates, unique_captures = split_by_membership(captures, originals, "key")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    original = F.when(F.length("payload") >= min_revisit_bytes, F.col("original"))
    duplicates = duplicates.join(originals, "key", "left").withColumns(
        {"repeat": row_number, "original": original}
    )
    return duplicates.unionByName(
        unique_captures.withColumn("repeat", F.lit(1)), allowMissingColumns=True
    )


def _build_capture_record(row: dict, output_dir: str) -> bytes:
    def build_record_id(key: str, row_number: int) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{output_dir}#{key}/{row_number}').urn}>"

    payload = row["payload"]
    original = row["original"]
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(row["key"], row["repeat"]),
        "WARC-Date": _format_warc_date(row["captured_at"]),
        "WARC-Target-URI": _escape_header_value(row["url"]),
        "WARC-Page-ID": (
            None
            if row["page_id"] is None
            else _escape_header_value(str(row["page_id"]))
        ),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": _HTTP_RESPONSE,
    }
    if original is None or (original["key"], 1) == (row["key"], row["repeat"]):
        return _serialize_record(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original["key"], 1),
        "WARC-Refers-To-Target-URI": _escape_header_value(original["url"]),
        "WARC-Refers-To-Date": _format_warc_date(original["captured_at"]),
    }
    return _serialize_record(fields | revisit_fields, http_headers)


def _serialize_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, compresslevel=3, mtime=0
    )


def _write_file(
    path: str, records: Iterator[bytes], created_at: datetime, target_bytes: int
) -> tuple[int, int]:
    """Write records until exhausted or the file reaches ``target_bytes``. Return the record count and file size."""
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    warcinfo_fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, path).urn}>",
        "WARC-Date": _format_warc_date(created_at),
        "WARC-Filename": path.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    with filesystem.open_output_stream(
        fs_path, compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        count, size = 0, stream.write(
            _serialize_record(
                warcinfo_fields,
                b"software: bookwright\r\nformat: WARC File Format 1.1\r\n",
            )
        )
        for record in records:
            count, size = count + 1, size + stream.write(record)
            if size >= target_bytes:
                break
    return count, size


def _read_file(path: str) -> Iterator[dict]:
    for offset, length, record in _iter_gzip_members(path):
        header, _, body = record.partition(_BLANK_LINE)
        lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
        fields = {name.lower(): value.strip() for name, _, value in lines}
        if not header.startswith(b"WARC/") or len(body) != int(
            fields["content-length"]
        ) + len(_BLANK_LINE):
            raise ValueError(f"{path} has no single whole record at byte {offset}")
        if fields["warc-type"] not in ("response", "revisit"):
            continue
        algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
        payload = None
        if fields["warc-type"] == "response":
            payload = body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2]
            expected_digest, digest = digest, _digest(payload)
            if algorithm == "sha1" and expected_digest != digest:
                raise ValueError(
                    f"{path} has a payload that does not match its digest at byte {offset}"
                )
        yield {
            "record_id": fields["warc-record-id"],
            "record_type": fields["warc-type"],
            "refers_to": fields.get("warc-refers-to"),
            "page_id": fields.get("warc-page-id"),
            "url": fields["warc-target-uri"],
            "captured_at": datetime.fromisoformat(fields["warc-date"]),
            "payload_digest": digest,
            "payload": payload,
            "path": path,
            "offset": offset,
            "length": length,
        }


def _iter_gzip_members(path: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each member of a gzip file."""
    filesystem, fs_path = _resolve_filesystem(path)
    with filesystem.open_input_stream(
        fs_path, compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        offset, buffer = 0, b""
        while buffer := buffer or stream.read(_READ_CHUNK_BYTES):
            decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
            chunks, length = [decompressor.decompress(buffer)], len(buffer)
            while not decompressor.eof:
                if not (buffer := stream.read(_READ_CHUNK_BYTES)):
                    raise ValueError(
                        f"{path} is cut off in the record at byte {offset}"
                    )
                chunks.append(decompressor.decompress(buffer))
                length += len(buffer)
            buffer = decompressor.unused_data
            yield offset, length - len(buffer), b"".join(chunks)
            offset += length - len(buffer)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    # Hadoop uses the s3a:// scheme, while Arrow expects s3://.
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _format_warc_date(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).isoformat().replace("+00:00", "Z")


def _escape_header_value(value: str) -> str:
    """Percent-encode whitespace, control characters and non-ASCII characters in a header value."""
    return quote(value, safe=punctuation)
