"""Read and write WARC 1.1 archives of response and revisit records.

Tasks stream whole files, with one gzip member per record, on any file system that Arrow supports.
Each task attempt writes to unique file names, and a manifest committed by Spark lists the files
from successful attempts. Orphan files from a lost executor never appear in the manifest.
"""

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from waitmart.llm.batches import SLICE_BYTES
from waitmart.sources.files import Folder, escape_glob

FILE_BYTES = 1 << 30
# Maps record columns to WARC header fields. The capture id is an extension to the standard.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "capture_id": "X-Capture-ID",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
RECORD_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in HEADER_FIELDS),
        ("http_head", pa.binary()),
        ("payload", pa.binary()),
    ]
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGEST_LABEL = "sha1:"
_BLANK_LINE = b"\r\n\r\n"
_MANIFEST = "manifest"
_ROWS_PER_BATCH = 256
_BUFFER_BYTES = 1 << 20


def write_archives(
    records: DataFrame,
    location: str,
    file_bytes: int = FILE_BYTES,
    compression: int = 1,
) -> DataFrame:
    """Write records to ``.warc.gz`` files of about ``file_bytes`` each and return the manifest.

    The manifest lists each file's ``name``, ``records`` and ``bytes``. A location can be written
    only once.
    """
    spark = records.sparkSession
    folder = Folder(records.sparkSession, location)
    write_partition = partial(
        _write_files, folder=folder.path, file_bytes=file_bytes, level=compression
    )
    manifest = records.select(*RECORD_SCHEMA.names).mapInArrow(
        write_partition, "name string, records long, bytes long"
    )
    manifest.write.parquet(folder.path_of(_MANIFEST))
    return spark.read.parquet(escape_glob(folder.path_of(_MANIFEST)))


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read response and revisit records from the manifest's files, or all archives if it is absent.

    A response's digest is computed from its payload; a revisit has a null payload. Records without
    a capture id header get a hash of their record id. A corrupt file raises an error with its path.
    """
    folder = Folder(spark, location)
    if folder.exists(_MANIFEST):
        manifest = spark.read.parquet(escape_glob(folder.path_of(_MANIFEST)))
        files = manifest.select(concat(lit(f"{folder.path}/"), "name").alias("path"))
    else:
        options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
        files = spark.read.load(
            escape_glob(folder.path), "binaryFile", **options
        ).select("path")
    repartitioned = files.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    records = repartitioned.mapInArrow(_read_files, from_arrow_schema(RECORD_SCHEMA))
    capture_id = coalesce(col("capture_id").try_cast("long"), xxhash64("record_id"))
    return records.withColumn(
        "capture_id", when(~col("capture_id").eqNullSafe(""), capture_id)
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_file_system(folder)
    gzip_members = (
        gzip.compress(_serialize_capture(row), level, mtime=0)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
        for row in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
    )
    for first_member in gzip_members:
        name = f"{uuid.uuid4().hex}.warc.gz"
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{name}", None, _BUFFER_BYTES) as file:
            size, count = (
                file.write(gzip.compress(_serialize_warcinfo(name), level, mtime=0)),
                0,
            )
            for member in chain([first_member], gzip_members):
                size, count = size + file.write(member), count + 1
                if size >= file_bytes:
                    break
        yield pa.record_batch({"name": [name], "records": [count], "bytes": [size]})


def _serialize_warcinfo(file_name: str) -> bytes:
    return _serialize_record(
        b"software: waitmart\r\nformat: WARC File Format 1.1\r\n",
        {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        },
    )


def _serialize_capture(row: dict) -> bytes:
    block = row["http_head"] + (row["payload"] or b"")
    values = row | {
        "payload_digest": row["payload_digest"]
        and _DIGEST_LABEL + row["payload_digest"],
        "capture_id": "" if row["capture_id"] is None else row["capture_id"],
    }
    return _serialize_record(
        block,
        {
            **{header: values[column] for column, header in HEADER_FIELDS.items()},
            "WARC-Profile": (
                _REVISIT_PROFILE if row["record_type"] == "revisit" else None
            ),
            "Content-Type": "application/http;msgtype=response",
        },
    )


def _serialize_record(block: bytes, fields: dict) -> bytes:
    fields |= {
        "WARC-Block-Digest": _DIGEST_LABEL + _digest(block),
        "Content-Length": len(block),
    }
    lines = (
        f"{header}: {value}" for header, value in fields.items() if value is not None
    )
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for fields, block in _read_records(path):
            if fields.get("warc-type") in ("response", "revisit"):
                rows.append(_record_to_row(fields, block))
                buffered_bytes += len(block) + sum(map(len, fields.values()))
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _read_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    fs, fs_path = _resolve_file_system(path)
    try:
        with fs.open_input_stream(fs_path) as stream:
            yield from _parse_records(io.BufferedReader(stream, _BUFFER_BYTES))
    except (OSError, KeyError, ValueError) as exc:
        raise ValueError(f"cannot read the archive {path}: {exc!r}") from exc


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    for version_line in filter(bytes.strip, stream):
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {version_line[:20]!r}")
        fields, name = {}, None
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t":
                fields[name] += f" {line.strip()}"
            else:
                name, value = line.split(":", 1)
                fields[name := name.lower()] = value.strip(" \t")
        length = int(fields["content-length"])
        if len(block := stream.read(length)) != length:
            raise ValueError("the last record is cut short")
        yield fields, block


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    row = {
        column: fields.get(header.lower()) for column, header in HEADER_FIELDS.items()
    }
    if row["record_type"] == "revisit":
        declared_digest = (
            row["payload_digest"] and row["payload_digest"].split(":")[-1].upper()
        )
        return row | {"http_head": block, "payload_digest": declared_digest}
    has_http_head = block.startswith(b"HTTP/") and _BLANK_LINE in block
    head_end = block.index(_BLANK_LINE) + len(_BLANK_LINE) if has_http_head else 0
    payload = block[head_end:]
    return row | {
        "http_head": block[:head_end],
        "payload": payload,
        "payload_digest": _digest(payload),
    }


def _digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path (unescaped, ``s3a`` for S3) to an Arrow file system and path."""
    scheme, rest = path.split(":", 1)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
