"""Write web pages as WARC 1.1 archives (ISO 28500), and read records from any WARC archive."""

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortstats.functions.sql import named_struct
from cohortstats.llm.task_files import (
    MANIFEST,
    create_file,
    open_file,
    publish_manifest,
    read_manifest,
    resolve_folder,
    repartition_files,
)
from cohortstats.llm.tasks import PIECE_BYTES, Batches, map_partitions, split_batches
from cohortstats.operators.frames import aggregate, with_columns, project
from cohortstats.operators.skew import join_group_lookup
from cohortstats.sources.filesystem import Location, join_path
from cohortstats.sources.workspace import materialize

FILE_BYTES = 1 << 30
PAGE_ID_FIELD = "page-id"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps output columns to the WARC header fields they are read from.
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "type": "warc-type",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = (
    f"{', '.join(f'{name} string' for name in _HEADER_COLUMNS)}, concurrent_to array<string>, "
    "http_head string, payload binary, payload_bytes long, payload_digest string"
)
_GZIP_MAGIC = b"\x1f\x8b"
_COMPRESSION_LEVEL = 3
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write ``page_id, url, html`` as WARC files, overwriting the folder, and return its manifest.

    Each row becomes a request, a response and a metadata record, linked by WARC-Concurrent-To and
    compressed individually. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page
    with the largest id keeps its response, and the others get a revisit record that refers to it.

    Null html is treated as empty, null ids sort first, and a missing URL becomes ``about:blank``.
    Record ids are derived from the row, so duplicate rows are read back as one capture.
    """
    folder = resolve_folder(pages.sparkSession, folder)
    payloads = project(
        pages, ["url"], page_id="bigint(page_id)", payload="binary(coalesce(html, ''))"
    )
    hashed = with_columns(payloads, content="unhex(sha2(payload, 256))")
    payload_groups = aggregate(
        hashed.where(f"length(payload) >= {min_revisit_bytes}"),
        ["content"],
        original=f"max({named_struct(page_id='page_id', url='url')})",
        pages="count(*)",
    )
    captures = join_group_lookup(
        hashed,
        materialize(payload_groups.where("pages > 1").drop("pages")),
        ["content"],
    )
    write_partition = partial(
        _write_partition, folder=folder, date=date, file_bytes=file_bytes
    )
    files = map_partitions(
        captures, write_partition, "file string, captures long, bytes long"
    )
    return publish_manifest(materialize(files), folder)


def read_warc(spark: SparkSession, folder: str, bodies: bool = True) -> DataFrame:
    """Read one row per record from the manifest's files, or all ``*.warc[.gz]`` if there is none.

    Each row has selected WARC header fields, the HTTP start line and headers (``http_head``), the
    ``payload``, its size (``payload_bytes``) and a recomputed ``payload_digest`` (base32 SHA-1).
    If ``bodies`` is false, only metadata records keep their payload. Files are streamed, and a
    malformed file raises an error.
    """
    folder = resolve_folder(spark, folder)
    if Location(spark, join_path(folder, MANIFEST)).exists():
        uri = F.concat(F.lit(join_path(folder, "")), "file")
        files = read_manifest(spark, folder).select(uri.alias("path"))
    else:
        read_options = {
            "pathGlobFilter": "*.{warc,warc.gz}",
            "recursiveFileLookup": "true",
        }
        files = spark.read.load(folder, "binaryFile", **read_options).select("path")
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Batches) -> Batches:
        paths = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        rows = (
            _row(*record, bodies) for path in paths for record in _read_records(path)
        )
        return (
            pa.RecordBatch.from_pylist(row_batch, schema)
            for row_batch in _batch_rows(rows)
        )

    return map_partitions(
        repartition_files(files, "path"), read_partition, _RECORD_SCHEMA
    )


def _write_partition(
    batches: Batches, folder: str, date: str, file_bytes: int
) -> Batches:
    pages = chain.from_iterable(
        chunk.to_pylist() for chunk in split_batches(batches, "payload")
    )
    for first_page in pages:
        file_name, stream = create_file(folder, ".warc.gz")
        with stream:
            n_captures, n_bytes = 0, stream.write(_build_file_header(file_name, date))
            for page in chain([first_page], pages):
                n_captures, n_bytes = n_captures + 1, n_bytes + stream.write(
                    _build_capture(date, **page)
                )
                if n_bytes >= file_bytes:
                    break
        yield pa.record_batch(
            {"file": [file_name], "captures": [n_captures], "bytes": [n_bytes]}
        )


def _build_file_header(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    block = b"software: cohortstats\r\nformat: WARC File Format 1.1\r\n"
    return _build_record("warcinfo", file_name, fields, block)


def _build_capture(date, page_id, url, payload, content, original) -> bytes:
    """Build the request, response (or revisit) and metadata records for one page."""
    uri = _target_uri(url)
    capture_key = f"{page_id} {content.hex()} {url!r}"
    host, _, path = uri.partition("#")[0].partition("://")[2].partition("/")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    response_type = "response"
    response_fields = {"WARC-Payload-Digest": f"sha1:{_digest(payload)}"}
    if original and original != {"page_id": page_id, "url": url}:
        response_type, payload = "revisit", b""
        original_key = f"{original['page_id']} {content.hex()} {original['url']!r}"
        response_fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id("response", original_key),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    concurrent_to = {"WARC-Concurrent-To": _record_id(response_type, capture_key)}
    metadata = "" if page_id is None else f"{PAGE_ID_FIELD}: {page_id}\r\n"
    records = (
        (
            "request",
            concurrent_to,
            "application/http; msgtype=request",
            request.encode(),
        ),
        (
            response_type,
            response_fields,
            "application/http; msgtype=response",
            http_head.encode() + payload,
        ),
        ("metadata", concurrent_to, "application/warc-fields", metadata.encode()),
    )
    common_fields = {"WARC-Date": date, "WARC-Target-URI": uri}
    return b"".join(
        _build_record(
            record_type,
            capture_key,
            {**common_fields, **fields, "Content-Type": content_type},
            block,
        )
        for record_type, fields, content_type, block in records
    )


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", _URI_CHARACTERS)


def _record_id(record_type: str, key: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_type} {key}')}>"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _build_record(
    record_type: str, key: str, fields: dict[str, str], block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(record_type, key),
        **fields,
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(header + block + b"\r\n\r\n", _COMPRESSION_LEVEL, wbits=31)


def _read_records(path: str) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    with open_file(path) as file:
        is_gzipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        file.seek(0)
        stream = io.BufferedReader(
            pa.CompressedInputStream(file, "gzip") if is_gzipped else file
        )
        for version_line in filter(bytes.strip, iter(stream.readline, b"")):
            fields = _read_header_fields(stream)
            length = fields.get("content-length", [""])[0]
            if not version_line.startswith(b"WARC/") or not length.isdecimal():
                raise ValueError(f"{path} holds something other than a WARC record")
            block = stream.read(int(length))
            if len(block) < int(length):
                raise ValueError(f"{path} ends within a record")
            yield fields, block


def _read_header_fields(stream: BinaryIO) -> dict[str, list[str]]:
    fields, values = {}, [""]
    while line := stream.readline().decode(errors="replace").rstrip():
        if line[0] in " \t":
            values[-1] = f"{values[-1]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            values = fields.setdefault(name.lower(), [])
            values.append(value.strip())
    return fields


def _row(fields: dict[str, list[str]], block: bytes, bodies: bool) -> dict:
    row = {
        column: fields.get(name, [None])[0] for column, name in _HEADER_COLUMNS.items()
    }
    payload = block
    if fields.get("content-type", [""])[0].lower().startswith("application/http"):
        http_head, _, payload = block.partition(b"\r\n\r\n")
        row["http_head"] = http_head.decode("latin-1")
    return row | {
        "concurrent_to": fields.get("warc-concurrent-to", []),
        "payload": payload if bodies or row["type"] == "metadata" else None,
        "payload_bytes": len(payload),
        "payload_digest": _digest(payload),
    }


def _batch_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Group rows into batches of about ``PIECE_BYTES``, estimating 1 KiB of headers per row."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += 1024 + len(row["payload"] or b"")
        if batch_bytes >= PIECE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    yield batch
