"""Read and write web pages as WARC 1.1 archives (ISO 28500).

Each record is a separate gzip member, so an index can point directly to it. Pages are deduplicated by payload: one is
stored as a `response`, and the others as `revisit` records that refer to it. Tasks stream to and from any file system
that Arrow supports: a mounted folder, HDFS, S3, GCS or Azure.
"""

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, count, groupby, islice
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.llm.documents import text_or_empty
from clickweir.llm.tasks import map_rows, materialize

ARCHIVE_BYTES = 1 << 30
COMPRESSION_LEVEL = 1
READ_BYTES = 1 << 14
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Non-alphanumeric characters allowed in a URI.
URI_SAFE_CHARS = "!#$%&'()*+,-./:;=?@[]_~"

_ARCHIVE_SCHEMA = pa.schema(
    {"path": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_url": pa.string(),
        "refers_to_date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    time: str | None = None,
) -> DataFrame:
    """Write a record per row of `pages` (`page_id`, `url`, `html`). Returns each archive's `path`, `records`, `bytes`.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Among duplicate payloads of at least
    `min_revisit_bytes`, the row with the largest `page_id` (then `url`) is written as a response, as are exact
    duplicates of that row. Nulls rank lowest. A null URL becomes `about:blank`. `time` names the capture timestamp
    column; without it, records are dated at the Unix epoch. Other columns are ignored.

    Each task attempt writes its own files and renames them to their final names once complete. The returned table
    lists only the files of successful attempts, so use it instead of listing the folder.
    """
    epoch_seconds = F.coalesce(F.unix_seconds(time), F.lit(0)) if time else F.lit(0)
    utc_timestamp = F.timestamp_add(
        "SECOND", epoch_seconds, F.expr("TIMESTAMP_NTZ'1970'")
    ).cast("string")
    date = F.concat(F.translate(utc_timestamp, " ", "T"), F.lit("Z"))
    url = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    capture = F.struct(
        F.col("page_id").cast("bigint").alias("page_id"),
        url.alias("url"),
        date.alias("date"),
    )
    rows = pages.select(
        capture.alias("capture"), text_or_empty("html").cast("binary").alias("payload")
    )
    rows = rows.withColumn("content", F.unhex(F.sha2("payload", 256)))
    groups = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("content")
    originals = materialize(
        groups.agg(
            F.max("capture").alias("original"), F.count("*").alias("copies")
        ).where("copies > 1")
    )
    records = rows.join(originals, "content", "left").select(
        "capture", "original", "payload"
    )
    return materialize(
        map_rows(
            records,
            partial(_write_partition, folder=folder, limit=archive_bytes),
            _ARCHIVE_SCHEMA,
        )
    )


def read_archives(archives: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read response and revisit records from the archives in the `path` column, sequentially within each task.

    Each row has the record's `page_id`, `record_type`, `record_id`, `refers_to_record`, `url` and `date`, its
    `payload_digest` (base32 SHA-1), `payload_bytes` and `payload`, and its `path`, `offset` and `length`. Revisits
    store no payload, so `payload_bytes` and `payload` are null; `refers_to_url` and `refers_to_date` identify the
    original response. A truncated file or a digest mismatch raises an error.
    """
    paths = archives.select("path")
    paths = paths.repartitionByRange(max(paths.count(), 1), "path")
    return map_rows(
        paths, partial(_read_partition, with_payloads=with_payloads), _RECORD_SCHEMA
    )


def read_captures(places: DataFrame) -> DataFrame:
    """Read the record at each distinct `path` and `offset` of an index, without scanning the archives.

    The output schema matches `read_archives`. Locations that contain a null or point to another record type are
    skipped. An offset in the middle of a record raises an error.
    """
    locations = places.select("path", "offset").dropna().distinct()
    return map_rows(
        locations.sortWithinPartitions("path", "offset"),
        _read_at_offsets,
        _RECORD_SCHEMA,
    )


def resolve_revisits(
    records: DataFrame, responses: DataFrame | None = None
) -> DataFrame:
    """Fill in each revisit's `payload` and `payload_bytes` from its response, whose `page_id` becomes `refers_to`.

    Responses are looked up in `responses`, which defaults to `records`. All three columns are null if none matches.
    """
    responses = records if responses is None else responses
    referenced_ids = materialize(
        records.select(F.col("refers_to_record").alias("record_id")).dropna().distinct()
    )
    responses = responses.join(referenced_ids, "record_id", "left_semi").dropDuplicates(
        ["record_id"]
    )
    response = F.struct("page_id", "payload_bytes", "payload").alias("response")
    responses = materialize(
        responses.select(F.col("record_id").alias("refers_to_record"), response)
    )
    revisits = records.where("record_type = 'revisit'").join(
        responses, "refers_to_record", "left"
    )
    revisits = revisits.withColumns(
        {name: F.col(f"response.{name}") for name in ("payload_bytes", "payload")}
    )
    revisits = revisits.select(
        *records.columns, F.col("response.page_id").alias("refers_to")
    )
    return records.where("record_type != 'revisit'").unionByName(
        revisits, allowMissingColumns=True
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return (
        (LocalFileSystem(), path)
        if ":" not in path.partition("/")[0]
        else FileSystem.from_uri(path)
    )


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(capture: dict, digest: str) -> str:
    name = f"{capture['url']} {capture['date']} {capture['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_gzip_member(fields: dict, block: bytes) -> bytes:
    fields = {**fields, "Content-Length": len(block)}
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block),
        COMPRESSION_LEVEL,
        mtime=0,
    )


def _build_page_member(capture: dict, original: dict | None, payload: bytes) -> bytes:
    digest = _digest(payload)
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": quote(capture["url"], URI_SAFE_CHARS),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original in (None, capture):
        return _build_gzip_member(fields, http_header + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest),
        "WARC-Refers-To-Target-URI": quote(original["url"], URI_SAFE_CHARS),
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
    }
    return _build_gzip_member(fields, http_header)


def _build_warcinfo_member(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, filename).urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: clickweir\r\nformat: WARC File Format 1.1\r\n"
    )


def _write_partition(rows: Iterator[tuple], folder: str, limit: int) -> Iterator[tuple]:
    fs, root = _resolve_filesystem(folder)
    fs.create_dir(root)
    for file_index, first_row in zip(count(), rows):
        filename = f"pages-{TaskContext.get().partitionId():05d}-{file_index:03d}-{uuid.uuid4().hex[:12]}.warc.gz"
        with fs.open_output_stream(
            f"{root}/{filename}.open", compression=None, buffer_size=1 << 20
        ) as archive:
            size, n_records = (
                archive.write(_build_warcinfo_member(filename, first_row[0]["date"])),
                0,
            )
            for row in chain([first_row], rows):
                size, n_records = (
                    size + archive.write(_build_page_member(*row)),
                    n_records + 1,
                )
                if size >= limit:
                    break
        fs.move(f"{root}/{filename}.open", f"{root}/{filename}")
        yield f"{folder}/{filename}", n_records, size


def _iter_gzip_members(
    archive: BinaryIO, path: str, offset: int = 0
) -> Iterator[tuple[bytes, int, int]]:
    """Yield the content, offset and length of each gzip member. `archive` must already be positioned at `offset`."""
    data = b""
    while data := data or archive.read(READ_BYTES):
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (data := data or archive.read(READ_BYTES)):
                raise ValueError(f"{path} ends within the record at byte {offset}.")
            chunks.append(decompressor.decompress(data))
            length = length + len(data) - len(decompressor.unused_data)
            data = decompressor.unused_data
        yield b"".join(chunks), offset, length
        offset += length


def _read_partition(paths: Iterator[tuple], with_payloads: bool) -> Iterator[tuple]:
    for (path,) in paths:
        fs, fs_path = _resolve_filesystem(path)
        with fs.open_input_stream(
            fs_path, compression=None, buffer_size=1 << 20
        ) as archive:
            yield from _iter_records(
                _iter_gzip_members(archive, path), path, with_payloads
            )


def _read_at_offsets(places: Iterator[tuple]) -> Iterator[tuple]:
    for path, locations in groupby(places, itemgetter(0)):
        fs, fs_path = _resolve_filesystem(path)
        with fs.open_input_file(fs_path) as archive:
            for _, offset in locations:
                archive.seek(offset)
                yield from _iter_records(
                    islice(_iter_gzip_members(archive, path, offset), 1),
                    path,
                    with_payloads=True,
                )


def _iter_records(
    members: Iterator[tuple[bytes, int, int]], path: str, with_payloads: bool
) -> Iterator[tuple]:
    for content, offset, length in members:
        if record := _parse_record(content, with_payloads, f"byte {offset} of {path}"):
            yield *record, path, offset, length


def _parse_record(content: bytes, with_payload: bool, location: str) -> tuple | None:
    header, _, body = content.partition(b"\r\n\r\n")
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or len(body) != int(fields.get("content-length", -1)) + 4
    ):
        raise ValueError(f"There is no single WARC record at {location}.")
    record_type = fields.get("warc-type")
    digest = fields.get("warc-payload-digest", "").partition("sha1:")[2] or None
    size = payload = None
    if record_type == "response":
        payload = body[:-4].partition(b"\r\n\r\n")[2]
        expected_digest = digest
        digest = _digest(payload)
        size = len(payload)
        if expected_digest not in (None, digest):
            raise ValueError(f"The payload at {location} doesn't match its digest.")
    elif record_type != "revisit":
        return None
    page_id = fields.get("warc-page-id", "")
    page_id = int(page_id) if page_id.removeprefix("-").isdecimal() else None
    record_fields = map(
        fields.get, ("warc-record-id", "warc-refers-to", "warc-target-uri", "warc-date")
    )
    refers_to_fields = map(
        fields.get, ("warc-refers-to-target-uri", "warc-refers-to-date")
    )
    return (
        page_id,
        record_type,
        *record_fields,
        *refers_to_fields,
        digest,
        size,
        payload if with_payload else None,
    )
