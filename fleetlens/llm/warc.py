"""Read and write web archives: WARC 1.1 files in which each record is a separate gzip member.

Files are written by Spark's writer, so a lost executor leaves no partial files. Tasks stream them through PyArrow
file systems, one file per task and one record at a time, regardless of file size. On file systems that only Hadoop
supports, Spark loads each file whole instead, so it must be at most 2 GB and fit in a task's memory.
"""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tasks import make_arrow_udf, map_records
from fleetlens.operators.joins import get_shuffle_partitions
from fleetlens.storage.location import Location, PathLike

_GZIP_MAGIC = b"\x1f\x8b\x08"
_EMPTY_GZIP_MEMBER = bytes.fromhex("1f8b08000000000000ff 0300 00000000 00000000")
_READ_CHUNK_BYTES = 2**13
_HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
)


class WarcMember(NamedTuple):
    """A byte range of a file, with the SHA-256 of its stored bytes and its decompressed ``record`` (None if corrupt)."""

    offset: int
    length: int
    digest: bytes
    record: bytes | None

    def header(self, name: str) -> str | None:
        """Return the value of the named WARC header, or None if it is missing."""
        header_block = (
            self.record[: self.record.find(b"\r\n\r\n")] if self.record else b""
        )
        match = re.search(rb"(?i)\n%b:[ \t]*([^\r\n]*)" % name.encode(), header_block)
        return match and match[1].decode(errors="replace")


def write_warc(
    pages_df: DataFrame,
    folder: PathLike,
    date: datetime,
    records_per_file: int = 50_000,
) -> None:
    """Write each row of ``pages_df`` (``page_id``, ``url``, ``html``) to a new folder as a WARC response record.

    Requires no shuffle. Null URLs and HTML are written as empty strings, and control characters in URLs are
    percent-encoded. Duplicate rows are preserved, extra columns are ignored, and empty input writes no records.
    """
    timestamp = f"{date:%Y-%m-%dT%H:%M:%SZ}"

    @make_arrow_udf("binary")
    def gzip_record(page_ids: pa.Array, urls: pa.Array, bodies: pa.Array) -> pa.Array:
        rows = zip(
            page_ids.to_pylist(), urls.to_pylist(), (body.as_py() for body in bodies)
        )
        return pa.array(
            (
                _compress_record_as_line(_build_response_record(*row, timestamp))
                for row in rows
            ),
            pa.binary(),
        )

    compressed_record = gzip_record(
        "page_id", F.expr("coalesce(url, '')"), F.expr("binary(coalesce(html, ''))")
    )
    records_df = pages_df.select(compressed_record.cast("string"))
    with Location(pages_df.sparkSession, folder).publishing() as staging_dir:
        records_df.write.option("maxRecordsPerFile", records_per_file).text(
            str(staging_dir), compression="none", lineSep="\0"
        )
        for file in staging_dir.glob("part-*.txt"):
            file.rename_to(staging_dir / f"{file.name.removesuffix('.txt')}.warc.gz")


def _build_response_record(
    page_id: int | None, url: str, body: bytes, timestamp: str
) -> bytes:
    digest = hashlib.sha256(body).hexdigest()
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {timestamp} {page_id} {digest}').urn}>",
        "WARC-Date": timestamp,
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(_HTTP_RESPONSE_HEADER) + len(body),
    }
    header_block = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n%b\r\n%b%b\r\n\r\n" % (
        header_block.encode(),
        _HTTP_RESPONSE_HEADER,
        body,
    )


def _compress_record_as_line(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which Spark's text writer restores as the line separator.

    That byte is the most significant byte of the uncompressed length. If it is nonzero, an empty member is appended first.
    """
    member = gzip.compress(record, compresslevel=6, mtime=0)
    return (member + _EMPTY_GZIP_MEMBER if member[-1] else member)[:-1]


def read_warc(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Read all records under a folder as ``file``, ``offset``, ``length``, ``type``, ``url`` and ``payload``.

    A response's payload excludes its HTTP headers. Each corrupt byte range becomes a row with a null type.
    """

    def parse_records(members: Iterator[WarcMember]) -> Iterator[dict]:
        for member in members:
            record_type = member.header("WARC-Type")
            payload = (
                member.record
                and member.record[:-4].split(
                    b"\r\n\r\n", 2 if record_type == "response" else 1
                )[-1]
            )
            yield member._asdict() | {
                "type": record_type,
                "url": member.header("WARC-Target-URI"),
                "payload": payload,
            }

    schema = (
        "file string, offset long, length long, type string, url string, payload binary"
    )
    return map_warc_files(spark, folder, parse_records, schema, batch_rows=64)


def list_warc_files(
    spark: SparkSession, folder: PathLike, *extra_cols: str
) -> DataFrame:
    """List the non-empty ``*.warc.gz`` files under a folder as ``uri``, ``file`` (relative path) and ``extra_cols``."""
    location = Location(spark, folder)
    files_df = spark.read.load(
        location.pattern,
        "binaryFile",
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    relative_path_start = len(location.uri.rstrip("/")) + 2
    return files_df.selectExpr(
        "_metadata.file_path AS uri",
        f"substring(path, {relative_path_start}) AS file",
        *extra_cols,
    )


def map_warc_files(
    spark: SparkSession,
    folder: PathLike,
    members_to_rows: Callable[[Iterator[WarcMember]], Iterable[dict]],
    schema: str,
    batch_rows: int,
) -> DataFrame:
    """Apply ``members_to_rows`` to each archive under a folder, adding the source ``file`` name to every row."""

    def read_files(files: Iterator[dict]) -> Iterator[dict]:
        for file in files:
            with (
                io.BytesIO(file["content"])
                if "content" in file
                else _open_stream(file["uri"])
            ) as stream:
                yield from (
                    {"file": file["file"], **row}
                    for row in members_to_rows(read_members(stream))
                )

    try:
        resolve_filesystem(quote(Location(spark, folder).uri, safe=":/@"))
    except (OSError, pa.ArrowException):
        files_df = list_warc_files(spark, folder, "content")
    else:
        files_df = list_warc_files(spark, folder).repartition(
            get_shuffle_partitions(spark)
        )
    return map_records(files_df, read_files, schema, batch_rows)


def _open_stream(uri: str) -> BinaryIO:
    filesystem, path = resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), 2**20)


def resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop-style URI."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def read_members(stream: BinaryIO) -> Iterator[WarcMember]:
    """Yield a file's records and the corrupt byte ranges between them. Together they cover every byte."""
    size, offset = stream.seek(0, io.SEEK_END), 0
    while offset < size:
        member = _read_member_at(stream, offset) or _read_corrupt_range(
            stream, offset, size
        )
        yield member
        offset += member.length


def _read_member_at(stream: BinaryIO, offset: int) -> WarcMember | None:
    """Read the record at ``offset``. Return None if the gzip member is truncated, corrupt or not a WARC record."""
    stream.seek(offset)
    decompressor = zlib.decompressobj(wbits=31)
    digest = hashlib.sha256()
    parts = []
    length = 0
    while not decompressor.eof:
        if not (chunk := stream.read(_READ_CHUNK_BYTES)):
            return None
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error:
            return None
        consumed = chunk[: len(chunk) - len(decompressor.unused_data)]
        digest.update(consumed)
        length += len(consumed)
    record = b"".join(parts)
    if not record.startswith(b"WARC/"):
        return None
    stream.seek(offset + length)
    if stream.read(len(_EMPTY_GZIP_MEMBER)) == _EMPTY_GZIP_MEMBER:
        digest.update(_EMPTY_GZIP_MEMBER)
        length += len(_EMPTY_GZIP_MEMBER)
    return WarcMember(offset, length, digest.digest(), record)


def _read_corrupt_range(stream: BinaryIO, offset: int, size: int) -> WarcMember:
    """Read the corrupt byte range from ``offset`` to the next valid record or the end of the file."""
    digest, end = hashlib.sha256(), offset
    while end < size and not _read_member_at(stream, end):
        stream.seek(end)
        chunk = stream.read(_READ_CHUNK_BYTES + len(_GZIP_MAGIC))
        skipped = (
            chunk[:magic_pos]
            if (magic_pos := chunk.find(_GZIP_MAGIC, 1)) > 0
            else chunk[:_READ_CHUNK_BYTES]
        )
        digest.update(skipped)
        end += len(skipped)
    return WarcMember(offset, end - offset, digest.digest(), None)
